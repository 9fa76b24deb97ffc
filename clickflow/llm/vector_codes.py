"""Compress embedding vectors to short codes: the nearest codebook entry for each part of a vector.

Codebooks are learned by Lloyd's rounds on whole numbers, so results don't depend on how rows are
spread.  Rows are kept in blocks, each with a tree over every part position, and another tree covers
the codebook's entries.  Walking both trees together, a bound on the distances between two nodes
rules out many entries at once.  Where one entry is left, the whole node joins it with its stored
sum; the points of leaves that stay uncertain are compared with the entries left to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.session import fresh_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
LARGEST = 1 << 28  # scaled components beyond this count as this, which keeps all sums exact
BLOCK_ROWS = 8192
LEAF_ROWS = 32


class Tree:
    """Points in the order of a balanced tree; every level cuts all its nodes in two at the median of their widest axis."""

    def __init__(self, points: np.ndarray, leaf: int):
        depth = max(0, int(np.log2(len(points) / leaf)))
        self.order = np.arange(len(points))
        self.bounds = [np.array([0, len(points)])]
        for _ in range(depth):
            cuts = self.bounds[-1]
            middles = (cuts[:-1] + cuts[1:]) // 2
            for a, m, b in zip(cuts, middles, cuts[1:]):
                rows = points[self.order[a:b]]
                axis = np.argmax(rows.max(0) - rows.min(0))
                self.order[a:b] = self.order[a:b][np.argpartition(rows[:, axis], m - a)]
            self.bounds.append(np.insert(cuts, np.arange(1, len(cuts)), middles))
        self._measure(points[self.order])

    @classmethod
    def stored(cls, points: np.ndarray, bounds: list[np.ndarray]) -> Tree:
        """A tree whose points lie in its order already."""
        tree = cls.__new__(cls)
        tree.order, tree.bounds = np.arange(len(points)), bounds
        tree._measure(points)
        return tree

    def _measure(self, points: np.ndarray) -> None:
        self.points = points
        self.low, self.high, self.sums = ([f.reduceat(points, b[:-1]) for b in self.bounds] for f in (np.minimum, np.maximum, np.add))

    def members(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The original numbers of all points in some nodes of a level, ascending."""
        cuts = self.bounds[level]
        return np.sort(np.concatenate([self.order[cuts[n]:cuts[n + 1]] for n in nodes]))


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """As fast floating-point numbers where squared distances stay exact, else as integers."""
    most = max((int(np.abs(a).max()) for a in arrays if a.size), default=0)
    kind = np.float64 if 4 * most * most * arrays[0].shape[1] < 1 << 52 else np.int64
    return [a.astype(kind) for a in arrays]


def nearest(tree: Tree, codebook: np.ndarray, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each of the tree's points (the first of several), and each entry's sum and number of points."""
    found = np.empty(len(tree.points), np.int64)
    sums, counts = np.zeros_like(codebook), np.zeros(len(codebook), np.int64)
    uncertain = np.zeros(len(found), bool)
    squares = (codebook * codebook).sum(1)
    todo = [(0, 0, np.zeros(1, np.int64))]
    while todo:
        level, node, near = todo.pop()
        at = min(level, len(entries.bounds) - 1)
        low, high, entry_low, entry_high = tree.low[level][node], tree.high[level][node], entries.low[at][near], entries.high[at][near]
        gap = np.maximum(np.maximum(low - entry_high, entry_low - high), 0)
        span = np.maximum(high - entry_low, entry_high - low)
        near = near[(gap * gap).sum(1) <= (span * span).sum(1).min()]
        first, last = tree.bounds[level][node:node + 2]
        if len(near) == 1 and entries.bounds[at][near[0] + 1] - entries.bounds[at][near[0]] == 1:
            entry = entries.order[entries.bounds[at][near[0]]]
            found[first:last] = entry
            sums[entry] += tree.sums[level][node]
            counts[entry] += last - first
        elif level + 1 == len(tree.bounds):
            left = entries.members(at, near)
            found[first:last] = left[np.argmin(squares[left] - 2 * (tree.points[first:last] @ codebook[left].T), axis=1)]
            uncertain[first:last] = True
        else:
            below = near if at + 1 == len(entries.bounds) else np.concatenate([2 * near, 2 * near + 1])
            todo += [(level + 1, 2 * node, below), (level + 1, 2 * node + 1, below)]
    if uncertain.any():
        joined, points = found[uncertain], tree.points[uncertain]
        order = np.argsort(joined, kind="stable")
        present, starts, sizes = np.unique(joined[order], return_index=True, return_counts=True)
        sums[present] += np.add.reduceat(points[order], starts)
        counts[present] += sizes
    return found, sums, counts


# Blocks of rows.

def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``vec_id, label, vector`` as blocks, with the points of every part position in the order of a tree."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(first, BLOCK_ROWS)
            vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
            scaled = np.floor(vectors.astype(np.float64) * SCALE).clip(-LARGEST, LARGEST).astype(np.int32)
            trees = [Tree(x, LEAF_ROWS) for x in np.split(scaled, PARTS, axis=1)]
            ends = pa.array([0, rows.num_rows], pa.int32())
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.ListArray.from_arrays(ends, rows.column("vec_id")), "label": pa.ListArray.from_arrays(ends, rows.column("label")),
                "bounds": [[b.astype("<i4").tobytes() for b in trees[0].bounds]],
                "orders": [[t.order.astype("<i4").tobytes() for t in trees]], "points": [[t.points.tobytes() for t in trees]]})


def _trees(batch: pa.RecordBatch, row: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """The order and the points of each part position of a stored block, and the bounds of the tree's levels."""
    bounds = [np.frombuffer(b, "<i4").astype(np.int64) for b in batch.column("bounds")[row].as_py()]
    for order, points in zip(batch.column("orders")[row].as_py(), batch.column("points")[row].as_py()):
        yield np.frombuffer(order, "<i4"), np.frombuffer(points, np.int32).reshape(bounds[0][-1], -1), bounds


def _assigned(batch: pa.RecordBatch, row: int, codebooks: np.ndarray):
    """For each part position of a block: its order, points, nearest entries, and the entries' sums and counts."""
    for codebook, (order, points, bounds) in zip(codebooks, _trees(batch, row)):
        points, codebook = _exact(points, codebook)
        found, sums, counts = nearest(Tree.stored(points, bounds), codebook, Tree(codebook, 1))
        yield order, ((points - codebook[found]) ** 2).sum(1), found, sums, counts


def _totals(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry's sum and number of points over all blocks, ``parts x entries x (width + 1)``."""
    parts, entries, width = codebooks.shape

    def add_up(batches):
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for total, (_, _, _, sums, counts) in zip(totals, _assigned(batch, row, codebooks)):
                    total[:, :-1] += sums.astype(np.int64)
                    total[:, -1] += counts
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"slot": slots, "total": totals.ravel()[slots]})

    totals = np.zeros(codebooks.shape[0] * entries * (width + 1), np.int64)
    found = blocks.mapInArrow(add_up, "slot bigint, total bigint").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
    totals[found["slot"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    return totals.reshape(parts, entries, width + 1)


def compress_vectors(rows: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for the usable rows of ``vec_id, vector, label``, and the codebooks.

    Components are scaled by 1,024 and rounded down.  A codebook starts with the vectors of the least
    ids; nulls come last, and equal ids go by their vectors.  ``code`` has two hexadecimal digits for each
    of the four parts, and ``error`` adds up their squared distances.  Rows whose vector is null, or holds
    a null or a number that isn't finite, are dropped.  All other vectors must have the same length,
    divisible by four.  Only codebook entries and their sums come to the driver.  An empty table gives
    empty codebooks and no rows.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "vector-codes")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = rows.select("vec_id", "label", "vector").where(F.col("vector").isNotNull() & usable)
    first = [r.vector for r in kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()]
    result = T.StructType([rows.schema["vec_id"], rows.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not first:
        return spark.createDataFrame([], result), np.zeros((PARTS, 0, 0), np.int64)
    scaled = np.floor(np.array(first, np.float64) * SCALE).clip(-LARGEST, LARGEST).astype(np.int64)
    codebooks = np.stack(np.split(scaled, PARTS, axis=1))

    stored = T.StructType([*(T.StructField(c, T.ArrayType(rows.schema[c].dataType)) for c in ("vec_id", "label")),
                           *(T.StructField(c, T.ArrayType(T.BinaryType())) for c in ("bounds", "orders", "points"))])
    kept.mapInArrow(_blocks, stored).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds):
        totals = _totals(blocks, codebooks)
        sums, counts = totals[:, :, :-1], totals[:, :, -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)

    def encode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("vec_id")[row].values
                codes, error = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for part, (order, distance, found, _, _) in enumerate(_assigned(batch, row, codebooks)):
                    codes[order, part] = found
                    error[order] += distance.astype(np.int64)
                digits = codes.tobytes().hex()
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "label": batch.column("label")[row].values,
                    "code": [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)], "error": error})

    return blocks.mapInArrow(encode, result), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components in decimal digits: by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: the errors of all rows with the same label added up; null is one label."""
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
