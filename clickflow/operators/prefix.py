"""Running (prefix) aggregates in arrival order, without a single-task sort.

A running aggregate gives every row the aggregate of all rows of its key
whose order value is at most (or, for an exclusive frame, below) its own.
``Window.partitionBy(key).orderBy(seq)`` computes that directly, but it sends
every row of a key to one task, and with no key it sends the whole table to
one task.  One hot user holding a third of the clicks would then be one task.

The scan here bounds every task instead:

1. Rows are cut into ranges of the order column ("buckets") of about
   ``rows_per_bucket`` rows each.
2. Inside a (key, bucket) pair a window computes the local running value.
3. A per-(key, bucket) summary, built with map-side partial aggregation, is
   scanned over earlier buckets of the same key: that is the carry.  The
   summary has at most one row per (key, bucket), so it is small next to the
   input.
4. The carry is joined back on (key, bucket) and merged with the local value.

The big side is shuffled once, by (key, bucket); the join reuses that
partitioning, so only the small carry side moves again.  When the whole input
fits in one bucket the carry steps are skipped.

Aggregates are described by :class:`Running` specs: an aggregate expression
over rows, the aggregate that combines the summaries of earlier buckets, and
the merge of carry and local value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target number of rows per order-column bucket.  Every task of the scan
# holds at most this many rows of one key.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

# A scan without a key spreads over at least the default parallelism in
# buckets, but no bucket gets fewer rows than this.
MIN_ROWS_PER_BUCKET = 50_000

# A carry table of the global scan has one row per bucket; up to this many
# rows it is broadcast, beyond it it is joined by a shuffle.
BROADCAST_BUCKET_LIMIT = 1_000_000


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``rows`` aggregates input rows (used both over the window frame and per
    bucket); ``buckets`` aggregates the per-bucket values of earlier buckets;
    ``merge(carry, local)`` combines them, where ``carry`` is null when the
    key has no earlier bucket.
    """

    name: str
    rows: Callable[[], Column]
    buckets: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    # Combines two carried values (either may be null), e.g. a carry from an
    # earlier micro-batch with one from earlier buckets.
    combine: Callable[[Column, Column], Column] = F.greatest


def _add(a: Column, b: Column) -> Column:
    return (F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast("bigint")


def count_rows(name: str) -> Running:
    """Number of rows so far."""
    return Running(name, lambda: F.count(F.lit(1)), F.sum,
                   lambda c, l: (F.coalesce(c, F.lit(0)) + l).cast("bigint"), _add)


def max_of(name: str, value: Callable[[], Column]) -> Running:
    """Largest value so far (structs compare field by field)."""
    return Running(name, lambda: F.max(value()), F.max, lambda c, l: F.greatest(c, l),
                   F.greatest)


def min_of(name: str, value: Callable[[], Column]) -> Running:
    """Smallest value so far; with ``struct(order, payload)`` the first record."""
    return Running(name, lambda: F.min(value()), F.min, lambda c, l: F.least(c, l), F.least)


@dataclass(frozen=True)
class BucketPlan:
    """Ranges of the order column: of equal width, or between ``cuts`` where they are given."""

    width: int
    count: int
    cuts: tuple[float, ...] = ()

    def balanced(self, df: DataFrame, order: str) -> BucketPlan:
        """As many ranges, cut at quantiles of ``order``: outliers and dense stretches don't fill one of them."""
        if self.count <= 1:
            return self
        shares = [k / self.count for k in range(1, self.count)]
        accuracy = min(max(10_000, 20 * self.count), 2**31 - 1)
        found = df.agg(F.percentile_approx(order, shares, accuracy).alias("cuts")).first().cuts
        cuts = tuple(sorted({float(c) for c in found or []}))
        return replace(self, count=len(cuts) + 1, cuts=cuts)

    def with_bucket(self, df: DataFrame, order: str, name: str = "_bucket") -> DataFrame:
        """Add each row's range number, which never decreases along ``order``; nulls are in the first."""
        if not self.cuts:
            return df.withColumn(name, self.bucket(F.col(order)))
        place = f"{name}_place"
        placed = df.withColumn(place, F.coalesce(F.col(order).cast("double"), F.lit(-math.inf)))
        search = Bucketizer(splits=[-math.inf, *self.cuts, math.inf], inputCol=place, outputCol=name)
        return search.transform(placed).withColumn(name, F.col(name).cast("bigint")).drop(place)

    def bucket(self, order: Column) -> Column:
        if self.count <= 1:
            return F.lit(0).cast("bigint")
        # floor(order / width) never decreases along the order column, which is
        # all the scan needs; it cannot overflow.
        return F.floor(order / F.lit(float(self.width))).cast("bigint")


@dataclass(frozen=True)
class OrderStats:
    """Smallest and largest order value and the row count of an input."""

    lo: int | None
    hi: int | None
    n: int

    def plan(self, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_buckets: int = 1,
             min_rows_per_bucket: int | None = None) -> BucketPlan:
        """Buckets of about ``rows_per_bucket`` rows at most.

        ``min_buckets`` asks for at least that many buckets (used by scans
        without a key, whose only parallelism is the bucket count), as long as
        each keeps ``min_rows_per_bucket`` rows.
        """
        if self.lo is None:
            return BucketPlan(width=1, count=1)
        floor = MIN_ROWS_PER_BUCKET if min_rows_per_bucket is None else min_rows_per_bucket
        buckets = math.ceil(self.n / rows_per_bucket)
        if min_buckets > 1:
            buckets = max(buckets, min(min_buckets, self.n // floor))
        if buckets <= 1:
            return BucketPlan(width=1, count=1)
        span = self.hi - self.lo + 1
        width = max(1, math.ceil(span / buckets))
        return BucketPlan(width=width, count=math.ceil(span / width) + 1)


def order_stats(df: DataFrame, order: str) -> OrderStats:
    """One small aggregate: min, max and count of the order column."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    lo, hi = row["lo"], row["hi"]
    return OrderStats(None if lo is None else int(lo), None if hi is None else int(hi),
                      int(row["n"] or 0))


def plan_buckets(df: DataFrame, order: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 min_buckets: int = 1,
                 min_rows_per_bucket: int | None = None) -> BucketPlan:
    """Choose buckets from the size and the quantiles of the order column."""
    plan = order_stats(df, order).plan(rows_per_bucket, min_buckets, min_rows_per_bucket)
    return plan.balanced(df, order)


def scan_parallelism(df: DataFrame) -> int:
    """The bucket count a scan without a key asks for: the cluster's default parallelism."""
    try:
        return int(df.sparkSession.sparkContext.defaultParallelism)
    except Exception:
        return 1


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Non-null surrogate key columns: the value (null replaced) and a null flag.

    Equi-joins on them match a null key with itself, and the window, the
    summary and the join all cluster on the same columns.
    """
    cols, names = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            filler = F.lit("")
        elif isinstance(dtype, (T.IntegralType, T.FractionalType, T.DecimalType)):
            filler = F.lit(0).cast(dtype)
        else:
            filler = F.lit("").cast(dtype)
        cols += [F.coalesce(F.col(k), filler).alias(f"_key{i}"),
                 F.col(k).isNull().alias(f"_null{i}")]
        names += [f"_key{i}", f"_null{i}"]
    return cols, names


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
            specs: Sequence[Running], *, exclusive: bool = False,
            plan: BucketPlan | None = None,
            rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
            initial: DataFrame | None = None) -> DataFrame:
    """Add one column per spec: its aggregate over the key's earlier rows.

    ``order`` names the order column(s); the first one is cut into buckets.
    Rows with equal order values are peers and see each other (the frame is a
    RANGE frame).  With ``exclusive`` the frame ends just before the row's own
    order value, which needs a single integral order column.

    ``initial`` holds values carried in from rows that precede all of ``df``
    (earlier micro-batches of a stream): one row per key with the key columns
    and one column per spec, named like the spec, as :func:`totals` gives.
    It is joined to the small per-(key, bucket) carry table, never to the
    rows themselves.
    """
    order = [order] if isinstance(order, str) else list(order)
    if exclusive and len(order) != 1:
        raise ValueError("an exclusive frame needs exactly one order column")
    plan = plan or plan_buckets(df, order[0], rows_per_bucket,
                                min_buckets=1 if keys else scan_parallelism(df))
    out_cols = df.columns
    frame_end = -1 if exclusive else Window.currentRow

    key_cols, key_names = _null_safe_keys(df, keys)
    base = df.select("*", *key_cols)

    if plan.count <= 1 and initial is None:
        w = (Window.partitionBy(*key_names).orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, frame_end))
        return base.select(
            *out_cols,
            *[s.merge(F.lit(None), s.rows().over(w)).alias(s.name) for s in specs])

    part = key_names + ["_bucket"]
    based = plan.with_bucket(base, order[0])
    w = (Window.partitionBy(*part).orderBy(*order)
         .rangeBetween(Window.unboundedPreceding, frame_end))
    local = based.select("*", *[s.rows().over(w).alias(f"_local_{s.name}") for s in specs])

    summary = based.groupBy(*part).agg(*[s.rows().alias(f"_sum_{s.name}") for s in specs])
    earlier = (Window.partitionBy(*key_names).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *part, *[s.buckets(F.col(f"_sum_{s.name}")).over(earlier).alias(f"_carry_{s.name}")
                 for s in specs])
    if initial is not None:
        init_cols, _ = _null_safe_keys(initial, keys)
        init = initial.select(*init_cols, *[F.col(s.name).alias(f"_init_{s.name}") for s in specs])
        if key_names:
            carry = carry.join(init, on=key_names, how="left")
        else:
            # One carried row for the whole input: join it on a constant.
            carry = carry.withColumn("_one", F.lit(1)).join(
                F.broadcast(init.withColumn("_one", F.lit(1))), on="_one", how="left")
        carry = carry.select(
            *part, *[s.combine(F.col(f"_init_{s.name}"), F.col(f"_carry_{s.name}"))
                     .alias(f"_carry_{s.name}") for s in specs])
    if not key_names and plan.count <= BROADCAST_BUCKET_LIMIT:
        # One row per bucket, and the bucket count is known: safe to broadcast.
        carry = F.broadcast(carry)
    joined = local.join(carry, on=part, how="left")
    return joined.select(
        *out_cols,
        *[s.merge(F.col(f"_carry_{s.name}"), F.col(f"_local_{s.name}")).alias(s.name)
          for s in specs])


def totals(df: DataFrame, keys: Sequence[str], specs: Sequence[Running],
           initial: DataFrame | None = None) -> DataFrame:
    """Per key, every spec's aggregate over all rows, combined with ``initial``.

    The result has the shape ``running`` takes as ``initial``: the value to
    carry into whatever follows ``df``.  Keys compare null-safely.
    """
    agg = df.groupBy(*keys).agg(*[s.rows().alias(s.name) for s in specs])
    if initial is None:
        return agg
    if not keys:
        carried = initial.withColumnsRenamed({s.name: f"_init_{s.name}" for s in specs})
        both = agg.withColumn("_one", F.lit(1)).join(
            F.broadcast(carried.withColumn("_one", F.lit(1))), on="_one", how="full_outer")
        return both.select(*[s.combine(F.col(f"_init_{s.name}"), F.col(s.name)).alias(s.name)
                             for s in specs])
    a = agg.alias("a")
    b = initial.alias("b")
    cond = None
    for k in keys:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    both = a.join(b, cond, "full_outer")
    return both.select(
        *[F.when(F.col(f"a.{k}").isNotNull() | F.col(f"b.{k}").isNull(), F.col(f"a.{k}"))
          .otherwise(F.col(f"b.{k}")).alias(k) for k in keys],
        *[s.combine(F.col(f"b.{s.name}"), F.col(f"a.{s.name}")).alias(s.name) for s in specs])
