"""Parsing and auditing of raw click-log lines.

A line becomes a click when it parses (see :mod:`clickflow.functions.parse`);
otherwise it is malformed and goes to quarantine with its position and raw
text, so loaded rows plus quarantined lines always add up to all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.parse import parse_click_line


def parse_clicks(lines: DataFrame, sep: str = " ", value: str = "value",
                 key: str = "line_id") -> DataFrame:
    """``line_id, ok, user, url, timestamp`` for every line.

    ``ok`` says whether the line parses; when it does not, the three fields
    are null.
    """
    parsed = lines.select(key, parse_click_line(value, sep).alias("p"))
    return parsed.select(key, "p.ok", "p.user", "p.url", "p.timestamp")


def number_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, value``: the lines of files with their numbers, from 1.

    ``lines``: ``path, block_start, value`` as :func:`clickflow.sources.text.log_scan` gives
    them.  Spark reads a large file in several blocks, each in order within one
    task.  The lines of every block are counted, the counts of a file's earlier blocks
    add up to where a block begins, and that small table is joined to the lines.
    """
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = placed.groupBy("path", "block_start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("path", "block_start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(blocks, ["path", "block_start"]).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "value")


def split_click_lines(lines: DataFrame, sep: str = " ") -> tuple[DataFrame, DataFrame]:
    """Split log lines into (clicks, quarantine).

    clicks: ``line_id, path, user, url, timestamp`` of the lines that parse;
    quarantine: ``line_id, path, value`` of the lines that do not.
    """
    parsed = lines.select("line_id", "path", "value", parse_click_line("value", sep).alias("p"))
    clicks = parsed.where(F.col("p.ok")).select(
        "line_id", "path", "p.user", "p.url", "p.timestamp")
    quarantine = parsed.where(~F.col("p.ok")).select("line_id", "path", "value")
    return clicks, quarantine


def merge_clicks(parsed: DataFrame) -> DataFrame:
    """``user, url, timestamp, log_lines, topic_messages``: each click once, with how often each input has it.

    ``parsed``: ``user, url, timestamp`` and ``from_log``, which tells log lines from messages.
    """
    return parsed.groupBy("user", "url", "timestamp").agg(
        F.count_if("from_log").alias("log_lines"), F.count_if(~F.col("from_log")).alias("topic_messages"))


def click_log_validation(lines: DataFrame, sep: str = " ") -> DataFrame:
    """``path, lines, parsed, malformed, empty, repeated`` per log file.

    A line is repeated when an identical line (anywhere in the log) has a
    smaller ``line_id``.  Finding repeats needs lines with equal text side by
    side, so the plan is:

    1. per (path, text): line count, parse count, smallest line id and how
       many lines carry it (a window over one file's copies of one text);
    2. per text: the smallest line id over all files, from a window over the
       step-one rows of that text (at most one row per file);
    3. per path: sums of the step-one counts.

    A text repeated across the whole log (the empty line, say) therefore
    never collects more than one row per file in a task.
    """
    parsed = lines.select("path", "line_id", "value",
                          parse_click_line("value", sep)["ok"].cast("int").alias("ok"))
    in_file = Window.partitionBy("path", "value")
    marked = parsed.withColumn("file_first", F.min("line_id").over(in_file))
    per_text = marked.groupBy("path", "value").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ok").alias("parsed"),
        F.first("file_first").alias("file_first"),
        F.count_if(F.col("line_id") == F.col("file_first")).alias("at_first"),
    )
    per_text = per_text.withColumn(
        "log_first", F.min("file_first").over(Window.partitionBy("value")))
    first_here = F.when(F.col("file_first") == F.col("log_first"), F.col("at_first")).otherwise(0)
    per_text = per_text.select(
        "path", "lines", "parsed",
        F.when(F.col("value") == F.lit(""), F.col("lines")).otherwise(0).alias("empty"),
        # A null line equals nothing, so it never counts as a repeat.
        F.when(F.col("value").isNull(), 0)
        .otherwise(F.col("lines") - first_here).alias("repeated"))
    report = per_text.groupBy("path").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("parsed").cast("bigint").alias("parsed"),
        F.sum("empty").cast("bigint").alias("empty"),
        F.sum("repeated").cast("bigint").alias("repeated"))
    return report.select("path", "lines", "parsed",
                         (F.col("lines") - F.col("parsed")).alias("malformed"),
                         "empty", "repeated")
