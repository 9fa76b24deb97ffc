"""How visitors move through the site: sessions, page transitions and daily reports.

Clicks are dealt out by user and stretch of event time, so a user with a large share of
all clicks is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
GAP_MS = 1_800_000


def page_of(url: Column | str) -> Column:
    """A url without its query string; null for a null url."""
    return F.substring_index(url, "?", 1)


def stretch(millis: Column, size: int) -> Column:
    """The number of the stretch of ``size`` milliseconds that a time lies in."""
    return ((millis - F.pmod(millis, F.lit(size).cast("bigint"))) / size).cast("bigint")


def _joined(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join neighbouring stretches of activity that lie at most ``gap`` apart."""
    in_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    opens = F.col("session_start") - F.lag("session_end").over(in_time) > gap
    numbered = parts.withColumn("opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("opens").over(in_time))
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("clicks").alias("clicks")).drop("session")


def user_click_sessions(clicks: DataFrame, gap: int = GAP_MS) -> DataFrame:
    """``user, session_start, session_end, clicks``: clicks of a user at most ``gap`` ms apart.

    Clicks are joined within each day first; a day leaves few sessions of each user, and
    those that go on over midnight are joined afterwards.  A null user is one user.
    """
    at = F.col("timestamp")
    parts = clicks.select("user", stretch(at, DAY_MS).alias("day"), at.alias("session_start"),
                          at.alias("session_end"), F.lit(1).cast("bigint").alias("clicks"))
    sessions = _joined(_joined(parts, ["user", "day"], gap), ["user"], gap)
    return sessions.select("user", "session_start", "session_end", "clicks")


def page_transitions(clicks: DataFrame, gap: int = GAP_MS) -> DataFrame:
    """``from_page, to_page, transitions``: how often users go from one page straight to the next.

    Two clicks in a row are a transition when at most ``gap`` ms lie between them.
    Re-delivered clicks count once, and clicks without a user are left out.  Each day also
    gets a copy of the clicks within ``gap`` after its end, so its last clicks find the next ones.
    """
    size = max(DAY_MS, gap)
    distinct = clicks.where(F.col("user").isNotNull()).groupBy("user", "url", "timestamp").agg(F.min("seq").alias("seq"))
    own, before = stretch(F.col("timestamp"), size), stretch(F.col("timestamp") - gap, size)
    dealt = distinct.select("user", "timestamp", "seq", page_of("url").alias("page"), own.alias("own"),
                            F.explode(F.array_distinct(F.array(own, before))).alias("part"))
    in_time = Window.partitionBy("user", "part").orderBy("timestamp", "seq")
    pairs = dealt.select("part", "own", F.col("page").alias("from_page"), F.lead("page").over(in_time).alias("to_page"),
                         (F.lead("timestamp").over(in_time) - F.col("timestamp")).alias("pause"))
    return (pairs.where((F.col("part") == F.col("own")) & (F.col("pause") <= gap))
            .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions")))


def daily_visitor_report(clicks: DataFrame) -> DataFrame:
    """``level, day_start, page, clicks, visitors`` per day and page, per day, and for the whole period.

    Visitors are different users that aren't null.  Clicks are counted per day, page and
    user first, and all three levels start from these counts.
    """
    day = F.col("timestamp") - F.pmod("timestamp", F.lit(DAY_MS).cast("bigint"))
    per_user = clicks.groupBy(day.alias("day_start"), page_of("url").alias("page"), "user").agg(
        F.count(F.lit(1)).alias("clicks"))

    def level(name: str, *keys: str) -> DataFrame:
        users = per_user.groupBy(*keys, "user").agg(F.sum("clicks").alias("clicks"))
        found = users.groupBy(*keys).agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.count("user").alias("visitors"))
        return found.select(F.lit(name).alias("level"),
                            *[F.col(c) if c in keys else F.lit(None).cast(kind).alias(c)
                              for c, kind in (("day_start", "bigint"), ("page", "string"))],
                            "clicks", "visitors")

    return level("page", "day_start", "page").union(level("day", "day_start")).union(level("all"))
