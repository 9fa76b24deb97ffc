"""The operators of this package applied to whole tables of documents.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import class_model, decontamination, licences, line_runs, near_duplicates, packing, repeated_bytes, secret_scan, spelling, spotsigs, token_planes, toxicity, vector_codes
from clickflow.llm.bytestrings import small_arrow_batches
from clickflow.llm.tokens import default_tokenizer
from clickflow.session import fresh_dir
from clickflow.sources.tables import read_table


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    small_arrow_batches(spark)
    return read_table(spark, sf_dir, "documents")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 ids; a row for each piece."""
    return packing.pack_documents(documents(spark, sf_dir), default_tokenizer())


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ids of all documents as byte planes, read the files back and list the documents in them."""
    path = fresh_dir(spark, "token-planes")
    token_planes.write_token_planes(documents(spark, sf_dir), path, default_tokenizer())
    return token_planes.read_token_planes(spark, path)


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents, and see how close an edited copy and the next document come."""
    return spotsigs.compare_with_edited(documents(spark, sf_dir))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that keep text after later copies of line runs are deleted."""
    return line_runs.remove_repeated_lines(documents(spark, sf_dir))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage of a benchmark item in any document."""
    return decontamination.find_passages(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, with weights from the labelled ones that aren't held out."""
    docs, labels, path = documents(spark, sf_dir), read_table(spark, sf_dir, "labels"), fresh_dir(spark, "toxicity")
    docs.select("doc_id", toxicity.pattern(F.col("text"), *toxicity.learn_stems(docs, labels)).alias("pattern")).write.parquet(path)
    patterns = spark.read.parquet(path)
    weights = toxicity.learn_weights(patterns, labels)
    return (patterns.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                            toxicity.score(F.col("pattern"), weights).alias("score"), "pattern")
            .select("doc_id", "held_out", "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "pattern"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.find_licences(documents(spark, sf_dir))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a class-based model of those that aren't held out."""
    return class_model.score_texts(documents(spark, sf_dir))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to: three-word shingles, 85 % alike."""
    docs = documents(spark, sf_dir).withColumn("row", F.monotonically_increasing_id())
    return near_duplicates.duplicate_groups(docs, 3, 85).select("doc_id", "n_shingles", "component_id", "kept")


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that stand elsewhere too."""
    found = repeated_bytes.remove_repeated_bytes(documents(spark, sf_dir))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with a digest of the three general kinds."""
    found = secret_scan.find_secrets(documents(spark, sf_dir))
    general = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*general))
    return found.select("doc_id", *map(count, general), F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A four-byte code for every embedding, with its error and that of its label."""
    rows = read_table(spark, sf_dir, "embeddings").withColumnRenamed("embedding", "vector")
    coded, codebooks = vector_codes.compress_vectors(rows)
    path = fresh_dir(spark, "embedding-codes")
    coded.write.parquet(path)
    return vector_codes.with_label_errors(spark.read.parquet(path)).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def spelling_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The usual form of every common word; one occurrence in 199 loses a letter first."""
    return spelling.spelling_variants(documents(spark, sf_dir), typo_every=199)
