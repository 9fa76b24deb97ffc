"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept, as a stored table.  Toxic documents go
first, then later copies of line runs, near duplicates but for one of each group, and
documents with passages of benchmark items.  What is left is encoded and packed into
sequences of 1,024 token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import small_arrow_batches
from clickflow.llm.decontamination import remove_contaminated
from clickflow.llm.line_runs import remove_repeated_lines
from clickflow.llm.near_duplicates import remove_near_duplicates
from clickflow.llm.packing import pack_documents
from clickflow.llm.tokens import default_tokenizer
from clickflow.llm.toxicity import remove_toxic
from clickflow.session import fresh_dir
from clickflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the labelled ones show to be toxic."""
    small_arrow_batches(spark)
    return remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs; documents of which nothing is left go."""
    small_arrow_batches(spark)
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_arrow_batches(spark)
    return remove_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    small_arrow_batches(spark)
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences; a row for each piece, with its ids and its place."""
    small_arrow_batches(spark)
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored in the session's work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
