"""User-defined per-key folds and per-row processing.

These two operators take Python callables for logic that cannot be written
as column expressions.  Both run through ``mapInArrow``, stream their input batch by
batch and hold no more than one batch in memory.  User functions get and return plain
Python values, so 64-bit integers stay exact and a missing value is None.

A fold with an arbitrary function is sequential within a key by definition:
every step needs the previous result.  An associative fold (sums, maxima,
counts) can say so, and is then split over arrival buckets like the built-in
running aggregates of :func:`clickflow.operators.prefix.running`, which are
faster still as they need no Python.
"""

from __future__ import annotations

from typing import Any, Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from clickflow.operators.prefix import BROADCAST_BUCKET_LIMIT, DEFAULT_ROWS_PER_BUCKET, BucketPlan, plan_buckets

_NO_KEY = object()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _comparable(key: Any) -> Any:
    """The key, or one stand-in for all NaNs, which don't equal each other."""
    return key if key == key else "NaN"


def _fold_sorted(groups: int, reduce, schema: T.StructType):
    """A ``mapInArrow`` function folding rows sorted by their first ``groups`` columns.

    Rows hold the group columns, the order column, then the values.  The
    accumulator restarts whenever the group changes; every row emits its
    group, order and accumulator.
    """
    out_schema = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc = _NO_KEY, None
        for batch in batches:
            out = []
            for row in _rows(batch):
                group, values = tuple(map(_comparable, row[:groups])), row[groups + 1:]
                if current is _NO_KEY or group != current:
                    current, acc = group, values
                else:
                    acc = tuple(reduce(acc, values))
                out.append((*row[:groups + 1], *acc))
            yield _batch(out, out_schema)

    return fold


def keyed_reduce(df: DataFrame, key: str, order: str,
                 reduce: Callable[[tuple, tuple], tuple],
                 values: Sequence[str], value_schema: T.StructType | str, *,
                 associative: bool = False, plan: BucketPlan | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Left-fold each key's rows in ``order`` with ``reduce``, emitting every step.

    ``reduce(acc, row)`` receives the accumulated value and the next row's
    ``values`` as tuples and returns the new accumulated tuple.  The first row
    of a key seeds the accumulator.  Output: ``key, order`` and the accumulator
    fields of ``value_schema`` after each row.  Null keys form one key.

    An arbitrary fold is sequential within a key: rows are hash-placed by key,
    sorted by (key, order) inside each partition, and folded in one walk.

    With ``associative=True`` (``reduce`` combines accumulators as well as
    rows, as sums, maxima and counts do) a hot key, one with more than
    ``rows_per_bucket`` rows, is split:

    1. its rows are cut into arrival ranges (buckets) of about
       ``rows_per_bucket`` rows of the table, and each (key, bucket) is folded
       on its own, in parallel;
    2. the last local value of every (key, bucket) is folded, per key and in
       bucket order, into the carry of the buckets before it (one row per
       (key, bucket), small next to the input);
    3. every row's local value is combined with its bucket's carry.

    All other rows are moved and folded once.
    """
    if isinstance(value_schema, str):
        value_schema = T._parse_datatype_string(value_schema)
    fields = [df.schema[key], df.schema[order], *value_schema.fields]
    out_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])
    acc_names = [f.name for f in value_schema.fields]
    columns = [key, order, *values]

    if associative:
        plan = plan or plan_buckets(df, order, rows_per_bucket)

    def whole(rows: DataFrame) -> DataFrame:
        placed = rows.select(*columns).repartition(F.col(key)).sortWithinPartitions(key, order)
        return placed.mapInArrow(_fold_sorted(1, reduce, out_schema), out_schema)

    if not associative or plan.count <= 1:
        return whole(df)

    # There are at most as many hot keys as the table has times rows_per_bucket rows.
    hot = F.broadcast(df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_rows"))
                      .where(F.col("_rows") > rows_per_bucket).select("_hot"))
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))

    bucket = "_bucket"
    based = plan.with_bucket(df.join(hot, is_hot, "left_semi"), order, bucket).select(key, bucket, order, *values)
    local_schema = T.StructType([out_schema[key], T.StructField(bucket, T.LongType()),
                                 *out_schema.fields[1:]])
    local = (based.repartition(F.col(key), F.col(bucket))
             .sortWithinPartitions(key, bucket, order)
             .mapInArrow(_fold_sorted(2, reduce, local_schema), local_schema))

    totals = local.groupBy(key, bucket).agg(
        F.max_by(F.struct(*acc_names), F.struct(order)).alias("_total"))  # in a struct, a null comes first
    totals = totals.select(key, bucket, *[F.col(f"_total.{n}").alias(n) for n in acc_names])
    carry_schema = T.StructType([out_schema[key], T.StructField(bucket, T.LongType()),
                                 T.StructField("_has", T.BooleanType()),
                                 *[T.StructField(f"_carry_{f.name}", f.dataType, True)
                                   for f in value_schema.fields]])

    carry_arrow, out_arrow = to_arrow_schema(carry_schema), to_arrow_schema(out_schema)

    def carry_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc = _NO_KEY, None
        for batch in batches:
            out = []
            for row in _rows(batch):
                k, total = _comparable(row[0]), row[2:]
                if current is _NO_KEY or k != current:
                    current, acc = k, None
                out.append((*row[:2], acc is not None, *(acc or (None,) * len(acc_names))))
                acc = total if acc is None else tuple(reduce(acc, total))
            yield _batch(out, carry_arrow)

    # One row per (key, bucket): walked per key in bucket order, one pass per
    # partition rather than one Python call per key.
    carry = (totals.repartition(F.col(key)).sortWithinPartitions(key, bucket)
             .mapInArrow(carry_of, carry_schema))
    if plan.count ** 2 <= BROADCAST_BUCKET_LIMIT:
        carry = F.broadcast(carry)  # hot keys times buckets: no need to move the rows again
    l, c = local.alias("l"), carry.alias("c")
    joined = l.join(c, F.col(f"l.{key}").eqNullSafe(F.col(f"c.{key}"))
                    & (F.col(f"l.{bucket}") == F.col(f"c.{bucket}")), "left")
    merged_cols = [F.col(f"l.{key}").alias(key), F.col(f"l.{order}").alias(order),
                   F.coalesce(F.col("c._has"), F.lit(False)).alias("_has"),
                   *[F.col(f"c._carry_{n}").alias(f"_carry_{n}") for n in acc_names],
                   *[F.col(f"l.{n}").alias(n) for n in acc_names]]
    width = len(acc_names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(*row[:2], *(reduce(row[3:3 + width], row[3 + width:]) if row[2]
                                       else row[3 + width:])) for row in _rows(batch)], out_arrow)

    split = joined.select(*merged_cols).mapInArrow(merge, out_schema)
    return whole(df.join(hot, is_hot, "left_anti")).unionAll(split)


def process_rows(df: DataFrame, process: Callable[[dict, Any], Iterable[tuple]],
                 schema: T.StructType | str, setup: Callable[[int], Any] | None = None) -> DataFrame:
    """Apply ``process(row, context)`` to every row; it may emit zero or more rows.

    ``setup(task_index)`` runs once per task before the first row (the place
    to open clients or load lookup data); its result is passed as ``context``.
    Rows arrive as dicts of column values; emitted tuples follow ``schema``.
    Per-row context such as event time or the partition index is expected as
    input columns (see :func:`clickflow.operators.event_time.with_watermark` and
    :func:`clickflow.operators.distribution.partition_index`).
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    out_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        context = setup(ctx.partitionId() if ctx else 0) if setup else None
        for batch in batches:
            names = batch.schema.names
            yield _batch([out for row in _rows(batch)
                          for out in process(dict(zip(names, row)), context)], out_schema)

    return df.mapInArrow(run, schema)
