"""Batch jobs over raw click-log lines (``click_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.parse import decode_utf8, parse_click_line
from clickflow.operators import clicklog
from clickflow.session import fresh_dir
from clickflow.sources.sinks import write_table
from clickflow.sources.tables import click_log, read_table

SEPARATOR = " "


def parse_clicks(spark: SparkSession, tables_dir: str, sep: str = SEPARATOR) -> DataFrame:
    """Every log line with a parse flag and, when it parses, its click fields."""
    return clicklog.parse_clicks(click_log(spark, tables_dir), sep)


def click_log_load(spark: SparkSession, tables_dir: str, sep: str = SEPARATOR,
                   output_dir: str | None = None) -> DataFrame:
    """Load log lines into a typed click table and quarantine the rest.

    Writes ``<output_dir>/clicks`` (``line_id, path, user, url, timestamp``) and
    ``<output_dir>/quarantine`` (``line_id, path, value``) as Parquet tables and
    returns the loaded clicks.  The log is read once for each table, which costs
    less than storing all parsed lines in between.
    """
    output_dir = output_dir or fresh_dir(spark, "click_log_load")
    clicks, quarantine = clicklog.split_click_lines(click_log(spark, tables_dir), sep)
    write_table(clicks, f"{output_dir}/clicks")
    write_table(quarantine, f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/clicks")


def click_log_validation(spark: SparkSession, tables_dir: str, sep: str = SEPARATOR) -> DataFrame:
    """Per log file: lines, parsed, malformed, empty and repeated line counts."""
    return clicklog.click_log_validation(click_log(spark, tables_dir), sep)


def click_history_merge(spark: SparkSession, tables_dir: str, sep: str = SEPARATOR,
                        output_dir: str | None = None) -> DataFrame:
    """Merge log lines and topic messages into one click table that holds each click once.

    Writes ``<output_dir>/clicks`` and ``<output_dir>/quarantine`` and returns the clicks.
    The quarantine keeps what doesn't parse: the ``path`` and ``line_id`` of a line or the
    ``partition`` and ``offset`` of a message, and the raw bytes.
    """
    output_dir = output_dir or fresh_dir(spark, "click_history_merge")
    lines = click_log(spark, tables_dir).select("path", "line_id", F.col("value").cast("binary").alias("value"), F.lit(True).alias("from_log"))
    messages = read_table(spark, tables_dir, "click_topic").select("partition", "offset", "value", F.lit(False).alias("from_log"))
    parsed = lines.unionByName(messages, allowMissingColumns=True).withColumn("p", parse_click_line(decode_utf8("value"), sep))
    write_table(clicklog.merge_clicks(parsed.where("p.ok").select("p.user", "p.url", "p.timestamp", "from_log")), f"{output_dir}/clicks")
    write_table(parsed.where("not p.ok").drop("p", "from_log"), f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/clicks")


# Expected results in DuckDB SQL.  A line parses when its third field,
# trimmed of characters up to U+0020, is a signed 64-bit integer.
_PARSED = r"""
WITH p AS (
  SELECT line_id, path, value, string_split(value, ' ') AS f FROM click_log),
q AS (
  SELECT line_id, path, value, f[1] AS u, f[2] AS l,
         CASE WHEN len(f) >= 3 THEN try_cast(nullif(regexp_extract(f[3],
              '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1), '') AS BIGINT) END AS ts
  FROM p)
"""
PARSE_CLICKS_SQL = _PARSED + """
SELECT line_id, coalesce(ts IS NOT NULL, false) AS ok,
       CASE WHEN ts IS NOT NULL THEN u END AS "user",
       CASE WHEN ts IS NOT NULL THEN l END AS url, ts AS "timestamp"
FROM q
"""
CLICK_LOG_LOAD_SQL = _PARSED + """
SELECT line_id, path, u AS "user", l AS url, ts AS "timestamp" FROM q WHERE ts IS NOT NULL
"""
CLICK_LOG_VALIDATION_SQL = _PARSED + """
, r AS (SELECT *, line_id > min(line_id) OVER (PARTITION BY value) AS rep FROM q)
SELECT path, count(*) AS lines, count(ts) AS parsed, count(*) - count(ts) AS malformed,
       count(*) FILTER (WHERE value = '') AS empty, count(*) FILTER (WHERE rep) AS repeated
FROM r GROUP BY path
"""
