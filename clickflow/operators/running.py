"""Per-user running aggregates over clicks in arrival (``seq``) order.

Each operator has a running form (one output row per input click, the value
as of that click) and a final form (one row per user, the last running
value).  Users compare exactly: case, white space and Unicode form matter,
and a null user is one group of its own.

Running forms use the bucketed prefix scan of :mod:`clickflow.operators.prefix`
so that a hot user never lands in a single task.  Final forms are plain
grouped aggregates, which Spark pre-aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.prefix import (
    DEFAULT_ROWS_PER_BUCKET,
    BucketPlan,
    count_rows,
    max_of,
    min_of,
    order_stats,
    running,
    scan_parallelism,
)


def best_record():
    """The struct whose maximum is a user's best click.

    Largest timestamp first; on equal timestamps the smaller seq wins, which
    ``bitwise_not(seq) = -seq - 1`` turns into "larger wins" without overflow.
    """
    return F.struct(F.col("timestamp").alias("timestamp"),
                    F.bitwise_not(F.col("seq")).alias("rank"),
                    F.col("seq").alias("seq"), F.col("url").alias("url"))


def running_clicks(clicks: DataFrame, *, plan: BucketPlan | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``seq, user, clicks``: the user's number of clicks up to this one."""
    out = running(clicks.select("seq", "user"), ["user"], "seq", [count_rows("clicks")],
                  plan=plan, rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user", "clicks")


def running_max(clicks: DataFrame, *, plan: BucketPlan | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``seq, user, url, timestamp``: largest timestamp so far.

    The other field, ``url``, stays that of the user's first click, as a
    field-wise running ``max`` keeps it.
    """
    specs = [
        min_of("first", lambda: F.struct(F.col("seq").alias("seq"), F.col("url").alias("url"))),
        max_of("max_ts", lambda: F.col("timestamp")),
    ]
    out = running(clicks.select("seq", "user", "url", "timestamp"), ["user"], "seq", specs,
                  plan=plan, rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user", F.col("first.url").alias("url"),
                      F.col("max_ts").alias("timestamp"))


def running_max_by(clicks: DataFrame, *, plan: BucketPlan | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``seq, best_seq, user, url, timestamp``: the user's best record so far.

    The best record has the largest timestamp; among equal timestamps the
    earlier arrival wins, so a late click never replaces an earlier best.
    """
    out = running(clicks.select("seq", "user", "url", "timestamp"), ["user"], "seq",
                  [max_of("best", best_record)], plan=plan, rows_per_bucket=rows_per_bucket)
    return out.select("seq", F.col("best.seq").alias("best_seq"), "user",
                      F.col("best.url").alias("url"), F.col("best.timestamp").alias("timestamp"))


def running_max_and_max_by(clicks: DataFrame, *, plan: BucketPlan | None = None,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``running_max`` and ``running_max_by`` from one scan.

    ``seq, user, url, timestamp`` (the ``max`` form: first url, largest
    timestamp) and ``best_seq, best_url, best_timestamp`` (the ``maxBy``
    form).  All three running values share one window pass.
    """
    specs = [
        min_of("first", lambda: F.struct(F.col("seq").alias("seq"), F.col("url").alias("url"))),
        max_of("max_ts", lambda: F.col("timestamp")),
        max_of("best", best_record),
    ]
    out = running(clicks.select("seq", "user", "url", "timestamp"), ["user"], "seq", specs,
                  plan=plan, rows_per_bucket=rows_per_bucket)
    return out.select("seq", "user", F.col("first.url").alias("url"),
                      F.col("max_ts").alias("timestamp"), F.col("best.seq").alias("best_seq"),
                      F.col("best.url").alias("best_url"),
                      F.col("best.timestamp").alias("best_timestamp"))


def most_active_user(clicks: DataFrame, *, plan: BucketPlan | None = None,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``seq, user, clicks``: the leader after every click.

    Step one gives each click its user's running count.  Step two takes, over
    all clicks so far, the (user, count) pair with the largest count; on equal
    counts the later click wins.  Step two is a global running maximum of
    ``struct(clicks, seq, user)`` done by the bucketed scan, so no step needs
    all rows in one task.
    """
    base = clicks.select("seq", "user")
    if plan is None:
        # One aggregate, two plans: the keyed count splits only what is big,
        # the global step also spreads over the cluster's parallelism.
        stats = order_stats(base, "seq")
        count_plan = stats.plan(rows_per_bucket).balanced(base, "seq")
        leader_plan = stats.plan(
            rows_per_bucket, min_buckets=scan_parallelism(base)).balanced(base, "seq")
    else:
        count_plan = leader_plan = plan
    counted = running_clicks(base, plan=count_plan)
    leader = running(
        counted, [], "seq",
        [max_of("leader", lambda: F.struct(F.col("clicks").alias("clicks"),
                                           F.col("seq").alias("seq"),
                                           F.col("user").alias("user")))],
        plan=leader_plan)
    return leader.select("seq", F.col("leader.user").alias("user"),
                         F.col("leader.clicks").alias("clicks"))


def running_clicks_final(clicks: DataFrame) -> DataFrame:
    """``user, clicks``: total clicks per user."""
    return clicks.groupBy("user").agg(F.count(F.lit(1)).alias("clicks"))


def running_max_final(clicks: DataFrame) -> DataFrame:
    """``user, url, timestamp``: largest timestamp and the first click's url."""
    agg = clicks.groupBy("user").agg(
        F.min(F.struct(F.col("seq").alias("seq"), F.col("url").alias("url"))).alias("first"),
        F.max("timestamp").alias("timestamp"))
    return agg.select("user", F.col("first.url").alias("url"), "timestamp")


def running_max_by_final(clicks: DataFrame) -> DataFrame:
    """``user, seq, url, timestamp``: the user's click with the largest timestamp."""
    agg = clicks.groupBy("user").agg(F.max(best_record()).alias("best"))
    return agg.select("user", F.col("best.seq").alias("seq"), F.col("best.url").alias("url"),
                      F.col("best.timestamp").alias("timestamp"))


def user_activity(clicks: DataFrame) -> DataFrame:
    """``user, clicks, last_seq``: click count and latest arrival per user."""
    return clicks.groupBy("user").agg(F.count(F.lit(1)).alias("clicks"),
                                      F.max("seq").alias("last_seq"))


def top_user(activity: DataFrame) -> DataFrame:
    """The one ``user, clicks`` row with the most clicks, latest last click on ties.

    A global ``max`` of a struct: every task keeps its own best row and only
    those meet in the final step.
    """
    best = activity.agg(F.max(F.struct(F.col("clicks").alias("clicks"),
                                       F.col("last_seq").alias("last_seq"),
                                       F.col("user").alias("user"))).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.user").alias("user"), F.col("best.clicks").alias("clicks"))


def most_active_user_final(clicks: DataFrame) -> DataFrame:
    """``user, clicks``: the user with the most clicks, the latest last click on ties."""
    return top_user(user_activity(clicks))
