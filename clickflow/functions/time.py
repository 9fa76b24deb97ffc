"""Event-time column expressions.

Click and reading times travel as epoch milliseconds in BIGINT columns.  These
helpers turn them into Spark instants and into the text form used by the
record renderers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest signed 64-bit value: the watermark before any record was seen.
MIN_LONG = -9223372036854775808


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(ms: Column | str) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP`` (an instant)."""
    return F.timestamp_millis(_col(ms))


def ts_text(ms: Column | str) -> Column:
    """Epoch milliseconds as text in UTC: ``yyyy-MM-dd HH:mm:ss.f``.

    The fraction is the millisecond count with trailing zeros removed but one
    digit always kept, so 1000 gives ``1970-01-01 00:00:01.0``, 1230 gives
    ``...01.23`` and 1001 gives ``...01.001``.  The text is assembled from the
    parts of a ``TIMESTAMP_NTZ``, which carry no time zone, so it does not
    depend on the session time zone.  Dates repeat every 400 years, so they are
    taken within one such period and any 64-bit time has a text.
    """
    ms = _col(ms)
    period = F.lit(400 * 365 * 86_400_000 + 97 * 86_400_000)
    periods = F.call_function("div", ms, period) - F.when(ms % period < 0, 1).otherwise(0)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall = F.timestamp_add("MILLISECOND", F.pmod(ms, period), epoch)
    year = (F.year(wall) + 400 * periods).cast("string")

    def two(part: Column) -> Column:
        return F.lpad(part.cast("string"), 2, "0")

    millis = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    return F.concat(
        F.when(F.length(year) < 4, F.lpad(year, 4, "0")).otherwise(year), F.lit("-"), two(F.month(wall)), F.lit("-"),
        two(F.dayofmonth(wall)), F.lit(" "), two(F.hour(wall)), F.lit(":"),
        two(F.minute(wall)), F.lit(":"), two(F.second(wall)), F.lit("."),
        F.regexp_replace(millis, "0{1,2}$", ""))


def watermark_from_max(max_seen: Column) -> Column:
    """Watermark for a zero-delay bounded-disorder assigner.

    It is the largest event time seen so far minus one millisecond, and the
    smallest 64-bit value while nothing has been seen.  The subtraction is
    guarded so that it cannot overflow.
    """
    return (
        F.when(max_seen.isNull() | (max_seen == F.lit(MIN_LONG)), F.lit(MIN_LONG))
        .otherwise(max_seen - F.lit(1))
        .cast("bigint")
    )
