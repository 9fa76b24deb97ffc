"""Batch jobs over the integer feed (``int_feed``) and the readings (``readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import distribution, event_time, transforms
from clickflow.sources.tables import int_feed, readings

OUTPUT_PARTITIONS = 4


def connect_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer feed and the readings merged into one stream of decimal text."""
    return transforms.connect_streams(int_feed(spark, tables_dir), readings(spark, tables_dir))


def partition_custom(spark: SparkSession, tables_dir: str, n: int = OUTPUT_PARTITIONS) -> DataFrame:
    """Each integer routed to partition ``value % 2`` of ``n``."""
    feed = int_feed(spark, tables_dir).select("seq", "value")
    return distribution.partition_custom(feed, n, distribution.modulo_partitioner(F.col("value")))


def rescale(spark: SparkSession, tables_dir: str, n: int = OUTPUT_PARTITIONS) -> DataFrame:
    """The integer feed spread round-robin over ``n`` partitions."""
    return distribution.rescale(int_feed(spark, tables_dir).select("seq", "value"), n)


def broadcast_rows(spark: SparkSession, tables_dir: str, n: int = OUTPUT_PARTITIONS) -> DataFrame:
    """Every integer copied to each of ``n`` partitions."""
    return distribution.broadcast_rows(int_feed(spark, tables_dir).select("seq", "value"), n)


def reading_time_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its event time, the watermark on arrival and its text."""
    return event_time.reading_trace(readings(spark, tables_dir))


# Expected results in DuckDB SQL.
CONNECT_STREAMS_SQL = """
SELECT 'int' AS source, seq, CAST(value AS VARCHAR) AS value FROM int_feed
UNION ALL SELECT 'long', seq, CAST(value AS VARCHAR) FROM readings
"""
PARTITION_CUSTOM_SQL = """
SELECT seq, value, CAST(((coalesce(value % 2, 0) % 4) + 4) % 4 AS INTEGER) AS partition FROM int_feed
"""
BROADCAST_ROWS_SQL = "SELECT seq, value, CAST(s AS INTEGER) AS shard FROM int_feed, range(4) t(s)"
READING_TIME_TRACE_SQL = """
SELECT seq, value, "timestamp", make_timestamp("timestamp" * 1000) AS event_time,
       coalesce(max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1,
                -9223372036854775808) AS watermark,
       '(' || value || ',' || "timestamp" || ')' AS text
FROM readings
"""
