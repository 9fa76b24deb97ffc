"""Replay-safe outputs for ``foreachBatch`` jobs.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input.  The writers here make that harmless:

* every attempt at a batch writes into its own folder,
  ``batch_id=<id>/attempt=<token>``;
* once the attempt's data is committed, an empty marker file
  ``_commits/<id>.<token>`` names it;
* readers see only attempts named by a marker, so the rows of an attempt that
  died half-way (before or after its data landed) are never read, and a batch
  that already has a marker is skipped when it is replayed.

* :class:`BatchTable`: the rows of each batch, as a table partitioned by
  ``batch_id`` and ``attempt``.  One version per batch id also serves as a
  value carried from batch to batch (:meth:`BatchTable.latest_before`).
* :class:`UpsertLog`: changed rows per key; reading it keeps the latest row
  of every key, which makes each batch an upsert (merge on read), starting
  from the latest periodic snapshot.  It also holds the values that jobs carry
  per key from batch to batch, so a batch writes only the keys it touches.

Nothing here deletes.  Commit markers are listed with one file-system
call; no Spark job is run to find them.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
_COMMITS = "_commits"

# Up to this many committed batches, readers filter on them inline (and prune
# partitions before listing files); beyond it they semi-join a table of them,
# broadcast up to the second limit (about 30 bytes per batch).
INLINE_COMMIT_LIMIT = 10_000
BROADCAST_COMMIT_LIMIT = 1_000_000
_SCHEMA = "_schema.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text_file(spark: SparkSession, path: str, text: str, overwrite: bool) -> None:
    """Create a small file holding ``text`` (an empty file for markers)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, overwrite)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class BatchTable:
    """A table written one micro-batch at a time."""

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.fmt = fmt

    # Commits.

    def commits(self, spark: SparkSession) -> dict[int, str]:
        """Committed batch ids and the attempt committed for each."""
        found: dict[int, str] = {}
        for name in list_names(spark, f"{self.path}/{_COMMITS}"):
            head, _, attempt = name.partition(".")
            if head.isdigit() and attempt:
                found[int(head)] = attempt
        return found

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        fs, hpath = _fs(spark, f"{self.path}/{_COMMITS}/{batch_id}.*")
        return bool(fs.globStatus(hpath))

    # Writing.

    def write(self, df: DataFrame, batch_id: int) -> str | None:
        """Write the batch unless it was already committed.

        Returns the attempt token when written, None when skipped.
        """
        spark = df.sparkSession
        if self.committed(spark, batch_id):
            return None
        attempt = "a" + uuid.uuid4().hex[:16]
        write_text_file(spark, f"{self.path}/{_SCHEMA}", df.schema.json(), overwrite=True)
        (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
           .withColumn(ATTEMPT_COLUMN, F.lit(attempt))
           .write.mode("append").partitionBy(BATCH_COLUMN, ATTEMPT_COLUMN)
           .format(self.fmt).save(self.path))
        write_text_file(spark, f"{self.path}/{_COMMITS}/{batch_id}.{attempt}", "",
                        overwrite=False)
        return attempt

    def attempt_folder(self, batch_id: int, attempt: str) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}"

    # Reading.

    def _schema(self, spark: SparkSession) -> T.StructType | None:
        text = read_text_file(spark, f"{self.path}/{_SCHEMA}")
        return T.StructType.fromJson(json.loads(text)) if text else None

    def _load(self, spark: SparkSession, path: str, partitioned: bool) -> DataFrame:
        schema = self._schema(spark)
        if schema is None:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        if partitioned:
            schema = T.StructType(schema.fields + [
                T.StructField(BATCH_COLUMN, T.LongType()),
                T.StructField(ATTEMPT_COLUMN, T.StringType())])
        return spark.read.format(self.fmt).schema(schema).load(path)

    def read(self, spark: SparkSession, keep_batch_id: bool = False) -> DataFrame:
        """All committed rows.

        The filter on the committed (batch, attempt) pairs only touches
        partition columns, so uncommitted attempts are pruned before any file
        is opened.
        """
        rows = self._load(spark, self.path, partitioned=True)
        commits = self.commits(spark)
        if len(commits) <= INLINE_COMMIT_LIMIT:
            committed = [f"{b}.{a}" for b, a in commits.items()]
            rows = rows.where(F.concat_ws(".", F.col(BATCH_COLUMN).cast("string"),
                                          F.col(ATTEMPT_COLUMN)).isin(committed))
        else:
            # Too many to inline in the plan: a semi-join on a table of the pairs,
            # broadcast while its exactly known row count stays small.
            pairs = spark.createDataFrame(list(commits.items()),
                                          f"{BATCH_COLUMN} long, {ATTEMPT_COLUMN} string")
            if len(commits) <= BROADCAST_COMMIT_LIMIT:
                pairs = F.broadcast(pairs)
            rows = rows.join(pairs, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi")
        rows = rows.drop(ATTEMPT_COLUMN)
        return rows if keep_batch_id else rows.drop(BATCH_COLUMN)

    def latest_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of the latest committed batch before ``batch_id``, if any.

        A committed batch that wrote no rows leaves no folder; it reads as an
        empty version.
        """
        earlier = {b: a for b, a in self.commits(spark).items() if b < batch_id}
        if not earlier:
            return None
        latest = max(earlier)
        folder = self.attempt_folder(latest, earlier[latest])
        if not path_exists(spark, folder):
            schema = self._schema(spark)
            return spark.createDataFrame([], schema) if schema is not None else None
        return self._load(spark, folder, partitioned=False)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The rows of the latest committed batch."""
        commits = self.commits(spark)
        return self.latest_before(spark, max(commits) + 1) if commits else None


class UpsertLog:
    """A keyed table kept current by per-batch upserts of changed rows.

    Every ``snapshot_every`` batches the current table is also written as a
    snapshot (under ``_snapshots``, keyed by the batch id it covers).  Reading
    takes the latest committed snapshot plus only the batches after it, so
    the work of a read does not grow with the age of the stream.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 50):
        self.table = BatchTable(path)
        self.snapshots = BatchTable(f"{self.table.path}/_snapshots")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self.table.committed(spark, batch_id)

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """The rows that earlier batches left for the keys of ``batch``; None when there was no batch."""
        spark = batch.sparkSession
        if not any(b < batch_id for b in self.table.commits(spark)):
            return None
        rows = self._current(spark, upto=batch_id - 1)
        if not self.keys:
            return rows
        touched = batch.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        return rows.join(touched, reduce(and_, same), "left_semi")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        self.table.write(changed, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0 and \
                not self.snapshots.committed(spark, batch_id):
            self.snapshots.write(self._current(spark, upto=batch_id), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: the row of each key from its latest batch."""
        return self._current(spark)

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The row of each key from its latest batch up to ``upto`` (all when None).

        A grouped ``max_by`` keeps one partial row per key and task before the
        shuffle, however many batches touched a key.  Null keys form one key.
        """
        rows = self.table.read(spark, keep_batch_id=True)
        if upto is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= upto)
        snaps = {b: a for b, a in self.snapshots.commits(spark).items()
                 if upto is None or b <= upto}
        if snaps:
            base_id = max(snaps)
            base = self.snapshots.latest_before(spark, base_id + 1)
            # Filters on the partition column: batches up to the snapshot are not read.
            rows = rows.where(F.col(BATCH_COLUMN) > base_id).unionByName(
                base.withColumn(BATCH_COLUMN, F.lit(base_id).cast("bigint")))
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
        return latest.where(F.col("_row").isNotNull()).select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
