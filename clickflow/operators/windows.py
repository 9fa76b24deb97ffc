"""URL view counts per event-time window.

Windows are aligned to the epoch: a window of size ``s`` starting at ``k * slide``
covers ``[k * slide, k * slide + s)`` milliseconds.  Counts of tumbling windows
are plain grouped aggregates on a window-start column computed from the timestamp,
so they need no shuffle beyond the one of the aggregate; sliding windows add one by
url.  No click is dropped as late in the batch form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.render import url_view_count_text

HOUR_MS = 3_600_000


def window_start(millis: Column, slide: int) -> Column:
    """Start of the aligned window slot holding ``millis`` (floor, also below 0)."""
    return millis - F.pmod(millis, F.lit(slide).cast("bigint"))


def url_view_count(clicks: DataFrame, size: int = HOUR_MS) -> DataFrame:
    """``url, count, window_start, window_end`` for tumbling windows."""
    start = window_start(F.col("timestamp"), size)
    counts = clicks.groupBy("url", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select("url", "count", "window_start",
                         (F.col("window_start") + F.lit(size)).alias("window_end"))


def url_view_count_sliding(clicks: DataFrame, size: int = HOUR_MS,
                           slide: int = 600_000) -> DataFrame:
    """``url, count, window_start, window_end`` for sliding windows.

    Clicks are first counted per (url, slide-sized pane), a shuffle-reducing
    pre-aggregation.  A pane's count comes in with the first window that holds
    the pane and goes out after the last one, so a running sum over these two
    changes gives the count of every window up to the url's next change.  However
    many windows hold a click, a task sorts two rows for each pane, and sorting
    spills where a table of all windows would have to fit in memory.
    Clicks without a timestamp count as often, in a window without bounds.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    panes = clicks.groupBy("url", window_start(F.col("timestamp"), slide).alias("pane")).agg(
        F.count(F.lit(1)).alias("n"))
    panes = panes.withColumn("n", F.when(F.col("pane").isNull(), F.col("n") * (size // slide)).otherwise(F.col("n")))
    changes = panes.select("url", F.inline(F.array(
        F.struct((F.col("pane") - F.lit(size - slide)).alias("start"), F.col("n").alias("change")),
        F.struct((F.col("pane") + F.lit(slide)).alias("start"), (-F.col("n")).alias("change")))))
    along = Window.partitionBy("url").orderBy("start", F.desc("change"))
    # Of several changes at one start, all but the last have no window before the next.
    spans = changes.select(
        "url", "start", F.lead("start").over(along).alias("next"),
        F.sum("change").over(along.rowsBetween(Window.unboundedPreceding, 0)).alias("count"))
    lasting = F.col("start").isNull() | (F.col("start") < F.col("next"))
    counts = spans.where((F.col("count") > 0) & lasting).select(
        "url", "count", F.explode_outer(F.sequence(F.col("start"), F.col("next") - F.lit(slide),
                                                   F.lit(slide).cast("bigint"))).alias("window_start"))
    return counts.select("url", "count", "window_start",
                         (F.col("window_start") + F.lit(size)).alias("window_end"))


def top_url_per_window(clicks: DataFrame, size: int = HOUR_MS) -> DataFrame:
    """``window_start, window_end, url, count``: the most viewed URL(s) per window.

    Ties give several rows.  The per-window maximum is a grouped aggregate
    (one row per window), joined back on (window, count): the joined side is
    tiny next to the counts, and adaptive execution broadcasts it once its
    measured size is known.
    """
    counts = url_view_count(clicks.where(F.col("url").isNotNull()), size)
    best = counts.groupBy("window_start").agg(F.max("count").alias("count"))
    top = counts.join(best, on=["window_start", "count"], how="left_semi")
    return top.select("window_start", "window_end", "url", "count")


def render_url_view_count(clicks: DataFrame, size: int = HOUR_MS) -> DataFrame:
    """``url, window_start, value``: each window count as UrlViewCount text."""
    counts = url_view_count(clicks, size)
    return counts.select("url", "window_start", url_view_count_text().alias("value"))
