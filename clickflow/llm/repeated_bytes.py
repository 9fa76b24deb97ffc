"""Find every byte that a long string covers which also starts somewhere else.

Each window of the length asked for picks the k-gram with the smallest hash inside it, so
equal windows pick equal k-grams at equal places.  Such a sample plays the part of a
difference cover (a set of positions that any two equal strings have in common), but holds
one position in about a hundred instead of one in ten, and only these are shuffled.
Neighbouring windows that pick the same k-gram are a run.  Runs are named by the hash of all
their bytes:

* A run whose name stands twice is repeated as a whole.
* A run whose k-gram stands nowhere else has no repeated window.
* The few others, at the edges of copies, are compared window by window with the distinct
  runs of the same k-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import Hasher, blocks, freeing, utf8
from clickflow.session import fresh_dir

WINDOW_BYTES = 400
RUNS_PER_TASK = 20_000


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from minima that run forth and back in blocks of that width."""
    rows = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    rows[:len(x)] = x
    rows = rows.reshape(-1, width)
    forth = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], forth[width - 1:len(x)])


def window_runs(texts: pa.Array, window: int):
    """For blocks of texts, the runs of windows with one k-gram: text, k-gram, name, and first and last window."""
    hasher, gram = Hasher(fold_case=False), max(1, window // 6)
    data, bounds = utf8(texts)
    for first, last in blocks(bounds):
        part, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        if len(part) < window:
            continue
        sums, place = hasher.sums(part), np.arange(len(part) - gram + 1)
        grams = hasher.between(sums, place, place + gram)
        # the leftmost of equal hashes: the place is in the low half
        chosen = sliding_minimum(grams >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64), window - gram + 1)
        chosen = (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.searchsorted(at, np.arange(len(chosen)), "right") - 1
        inside = np.arange(len(chosen)) + window <= at[text + 1]
        change = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
        start = np.flatnonzero(inside & np.append(True, change | ~inside[:-1]))
        stop = np.flatnonzero(inside & np.append(change | ~inside[1:], True))
        picked = chosen[start]
        names = hasher.between(sums, start, stop + window) + (picked - start).astype(np.uint64)
        yield text[start] + first, grams[picked].view(np.int64), names.view(np.int64), start - at[text[start]], stop - at[text[start]]


def repeated_windows(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``row, start, stop``: ranges of places in the UTF-8 bytes where windows begin that also begin elsewhere.

    ``docs``: ``row, text``.
    """
    spark = docs.sparkSession

    def find(batches):
        for batch in batches:
            for text, grams, names, start, stop in window_runs(batch.column("text"), window):
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text)), *map(pa.array, (grams, names, start, stop))],
                                                 ["row", "gram", "name", "start", "stop"])

    path = fresh_dir(spark, "window-runs")
    docs.mapInArrow(freeing(find), "row bigint, gram bigint, name bigint, start bigint, stop bigint").write.parquet(path)
    runs = spark.read.parquet(path)
    names = runs.groupBy("gram", "name").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "stop")).alias("first"))
    grams = names.groupBy("gram").agg(F.count("*").alias("names"), F.min("n").alias("least"), F.max("n").alias("most")).filter("names > 1 or most > 1")
    path = fresh_dir(spark, "run-names")
    names.join(grams, "gram").write.parquet(path)
    names = spark.read.parquet(path)
    whole = runs.join(names.filter("n > 1").select("gram", "name"), ["gram", "name"]).select("row", "start", "stop")

    # the distinct runs of k-grams that have runs of which only a part may be repeated
    wanted = names.filter("names > 1 and least = 1").select(
        "first.row", F.struct("gram", "first.start", "first.stop", (F.col("n") == 1).alias("open"),
                              F.ceil(F.col("names") / RUNS_PER_TASK).cast("int").alias("slices")).alias("run"))

    def cut(batches):
        for batch in batches:
            out = []
            for row, text, found in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "runs"))):
                data = text.encode()
                out += [(r["gram"], k, r["slices"], row, r["start"], r["open"], data[r["start"]:r["stop"] + window])
                        for r in found for k in range(r["slices"])]
            kinds = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*out)) or [()] * 7, kinds)],
                                             ["gram", "slice", "slices", "row", "start", "open", "data"])

    def compare(batches):
        hasher, key, waiting = Hasher(fold_case=False), None, []

        def windows(data: pa.Array, slices: int, part: int):
            data, bounds = utf8(data)
            sums, sizes = hasher.sums(data), np.diff(bounds) - window + 1
            run = np.repeat(np.arange(len(sizes)), sizes)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            values = hasher.between(sums, bounds[run] + offset, bounds[run] + offset + window)
            mine = values % np.uint64(slices) == part
            return run[mine], offset[mine], values[mine]

        def repeated():
            """Ranges of repeated windows in the open runs of one k-gram."""
            if len(waiting) == 0:
                return
            row, start, is_open = (np.concatenate([w[k] for w in waiting]) for k in range(3))
            before = np.cumsum([0, *(len(w[0]) for w in waiting)])
            run = np.concatenate([w[3] + b for w, b in zip(waiting, before)])
            offset, values = (np.concatenate([w[k] for w in waiting]) for k in (4, 5))
            _, which, n = np.unique(values, return_inverse=True, return_counts=True)
            hit = np.flatnonzero((n[which] > 1) & is_open[run])
            if len(hit):
                new = np.append(True, (np.diff(run[hit]) != 0) | (np.diff(offset[hit]) != 1))
                a, b = hit[new], hit[np.append(new[1:], True)]
                yield pa.RecordBatch.from_arrays([pa.array(row[run[a]]), pa.array(start[run[a]] + offset[a]), pa.array(start[run[b]] + offset[b])],
                                                 ["row", "start", "stop"])

        for batch in batches:
            gram, part, slices = (batch.column(c).to_numpy() for c in ("gram", "slice", "slices"))
            edges = np.flatnonzero(np.append(True, (np.diff(gram) != 0) | (np.diff(part) != 0))) if len(gram) else []
            for a, b in zip(edges, [*edges[1:], len(gram)]):
                if key != (gram[a], part[a]):
                    yield from repeated()
                    key, waiting = (gram[a], part[a]), []
                some = batch.slice(a, b - a)
                waiting.append((some.column("row").to_numpy(), some.column("start").to_numpy(), some.column("open").to_numpy(zero_copy_only=False),
                                *windows(some.column("data").cast(pa.large_binary()).view(pa.large_string()), int(slices[a]), int(part[a]))))
        yield from repeated()

    parts = (docs.join(wanted.groupBy("row").agg(F.collect_list("run").alias("runs")), "row")
             .mapInArrow(freeing(cut), "gram bigint, slice int, slices int, row bigint, start bigint, open boolean, data binary")
             .repartition("gram", "slice").sortWithinPartitions("gram", "slice")
             .mapInArrow(freeing(compare), "row bigint, start bigint, stop bigint"))
    return whole.union(parts)


def spans(ranges: list[dict], window: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that windows in these ranges cover."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["start"], r["stop"] + window) for r in ranges or ()):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove from each text all bytes covered by a ``window``-byte string that also starts elsewhere.

    Returns ``doc_id, n_bytes, removed`` (the spans, as first byte and the byte after the last) and
    ``kept``, the other bytes.  Every copy goes, the first one too; overlaps count.  Null texts are
    empty; repeated rows are copies of each other.  ``docs`` is read three times, so it should be a
    stored table.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_windows(rows.select("row", "text"), window).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def cut(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                data = text.encode()
                gone = spans(ranges, window)
                edges = [0, *(x for span in gone for x in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(found, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        freeing(cut), "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
