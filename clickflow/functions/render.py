"""Record renderers: the text forms of a click and of a URL view count.

These are the ``toString`` forms that click records are printed and published
in.  A null field prints as ``null``, as string concatenation does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.time import ts_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_text(c: Column | str) -> Column:
    """A string column with null shown as the word ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def event_text(user: Column | str = "user", url: Column | str = "url",
               timestamp: Column | str = "timestamp") -> Column:
    """``Event{user='U',url='L',timestamp=T}``: the compact click form."""
    return F.concat(
        F.lit("Event{user='"), null_text(user),
        F.lit("',url='"), null_text(url),
        F.lit("',timestamp="), null_text(ts_text(_col(timestamp))),
        F.lit("}"),
    )


def event_review_text(user: Column | str = "user", url: Column | str = "url",
                      timestamp: Column | str = "timestamp") -> Column:
    """``EventReview{user='U', url='L', timestamp=T}``: the spaced click form."""
    return F.concat(
        F.lit("EventReview{user='"), null_text(user),
        F.lit("', url='"), null_text(url),
        F.lit("', timestamp="), null_text(ts_text(_col(timestamp))),
        F.lit("}"),
    )


def url_view_count_text(url: Column | str = "url", count: Column | str = "count",
                        window_start: Column | str = "window_start",
                        window_end: Column | str = "window_end") -> Column:
    """``UrlViewCount{url='L', count=N, windowStart=A, windowEnd=B}``."""
    return F.concat(
        F.lit("UrlViewCount{url='"), null_text(url),
        F.lit("', count="), null_text(count),
        F.lit(", windowStart="), null_text(ts_text(_col(window_start))),
        F.lit(", windowEnd="), null_text(ts_text(_col(window_end))),
        F.lit("}"),
    )


RENDERERS = {
    "event": event_text,
    "event_review": event_review_text,
}
