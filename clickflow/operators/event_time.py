"""Event time and watermarks.

Clicks and readings carry their event time as epoch milliseconds.  The
watermark follows a bounded-disorder assigner with zero allowed delay: after
a record it is the largest event time seen so far minus one millisecond, and
the smallest 64-bit value before the first record.  The watermark in force when
a record arrives is therefore computed from all records with a smaller
``seq``: an exclusive global running maximum, done by the bucketed scan.

Nothing here drops a record; lateness is reported, not enforced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.time import event_instant, watermark_from_max
from clickflow.operators.prefix import (
    DEFAULT_ROWS_PER_BUCKET,
    BucketPlan,
    max_of,
    running,
)


def with_event_time(df: DataFrame, millis: str = "timestamp", column: str = "event_time",
                    delay: str = "0 seconds") -> DataFrame:
    """Attach ``event_time`` from a millisecond field and declare the watermark.

    No row is dropped; on a stream, later stateful steps (windows, state
    timeouts) see the declared zero-delay watermark.
    """
    return df.withColumn(column, event_instant(millis)).withWatermark(column, delay)


def with_watermark(df: DataFrame, *, order: str = "seq", millis: str = "timestamp",
                   column: str = "watermark", plan: BucketPlan | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   seen_before: int | None = None) -> DataFrame:
    """Add the watermark in force when each row arrived.

    It is the largest ``millis`` among rows with a smaller ``order`` value,
    minus one, or the smallest 64-bit value for the first row.
    ``seen_before`` is the largest ``millis`` of rows that precede all of
    ``df`` (earlier micro-batches of a stream), if any.
    """
    out = running(df, [], order, [max_of("_seen", lambda: F.col(millis))], exclusive=True,
                  plan=plan, rows_per_bucket=rows_per_bucket)
    seen = F.col("_seen")
    if seen_before is not None:
        seen = F.greatest(seen, F.lit(seen_before).cast("bigint"))
    return out.withColumn(column, watermark_from_max(seen)).drop("_seen")


def watermark_audit(clicks: DataFrame, **kw) -> DataFrame:
    """``seq, timestamp, watermark`` for every click."""
    return with_watermark(clicks.select("seq", "timestamp"), **kw).select(
        "seq", "timestamp", "watermark")


def late_clicks(clicks: DataFrame, **kw) -> DataFrame:
    """``user, clicks, late, max_lag`` per user.

    A click is late when its timestamp is at or below the (global) watermark in
    force on arrival; its lag is ``watermark + 1 - timestamp`` milliseconds.
    """
    marked = with_watermark(clicks.select("seq", "user", "timestamp"), **kw)
    late = F.col("timestamp") <= F.col("watermark")
    lag = F.when(late, F.col("watermark") + F.lit(1) - F.col("timestamp"))
    return marked.groupBy("user").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(late).alias("late"),
        F.max(lag).alias("max_lag"),
    )


def reading_trace(readings: DataFrame, **kw) -> DataFrame:
    """``seq, value, timestamp, event_time, watermark, text`` for every reading.

    ``text`` is the reading as the pair ``(value,timestamp)`` in decimal.
    """
    marked = with_watermark(readings.select("seq", "value", "timestamp"), **kw)
    text = F.concat(F.lit("("), F.col("value").cast("string"), F.lit(","),
                    F.col("timestamp").cast("string"), F.lit(")"))
    return marked.select("seq", "value", "timestamp",
                         event_instant("timestamp").alias("event_time"),
                         "watermark", text.alias("text"))
