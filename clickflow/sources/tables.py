"""Readers for the Parquet tables the batch jobs run on.

Each reader selects exactly the columns of its schema, so Spark prunes the
scan to them, and casts them to the schema's types.  Filters that callers add
later are pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed clicks: ``seq, user, url, timestamp``."""
    return read_table(spark, tables_dir, "click_events")


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw click-log lines: ``line_id, path, value``."""
    return read_table(spark, tables_dir, "click_log")


def click_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the clicks topic in Kafka's record shape."""
    return read_table(spark, tables_dir, "click_topic")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of plain-text files: ``line_id, path, value``."""
    return read_table(spark, tables_dir, "text_lines")


def int_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers drawn by two parallel tasks: ``seq, task, value``."""
    return read_table(spark, tables_dir, "int_feed")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random 64-bit readings with their time: ``seq, value, timestamp``."""
    return read_table(spark, tables_dir, "readings")
