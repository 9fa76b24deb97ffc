"""Find passages of benchmark items in documents, also where a few words were changed.

An item is split into pieces of six words.  A passage with fewer changed, missing or
added words than there are pieces keeps one piece whole (the pigeonhole principle), so
only places where a piece stands word for word are compared with the item, by Myers'
bit-parallel edit distance over words.  Case and punctuation don't count.

Items and their pieces are stored tables, which documents join, so a benchmark may have any
size.  The documents are read once: a bitmap of fixed size shows which of their word runs can
be a piece, and only documents with such a run are looked at again.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import PUNCTUATION, WHITE_SPACE, Hasher, blocks, freeing, utf8
from clickflow.session import fresh_dir

PIECE_WORDS = 6
#: Pieces are marked in a bitmap of 2^25 bits (4 MB).  A fuller bitmap lets more other runs through, but loses none.
BITMAP_BITS = 25


def distances(pattern: list[int], words: list[int]) -> list[int]:
    """The least number of word edits between the pattern and any run of words that ends at each word."""
    full, top, at = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1), defaultdict(int)
    for k, word in enumerate(pattern):
        at[word] |= 1 << k
    up, down, now, out = full, 0, len(pattern), []
    for word in words:
        x = at.get(word, 0) | down
        same = ((up + (x & up)) ^ up) | x
        less, more = up & same, down | (full & ~(up | same))
        now += bool(more & top) - bool(less & top)
        out.append(now)
        more = (more << 1) & full
        down, up = more & same, ((less << 1) | ~(more | same)) & full
    return out


def word_hasher() -> Hasher:
    return Hasher(separators=WHITE_SPACE + PUNCTUATION)


def store_items(items: DataFrame) -> DataFrame:
    """A stored row for each item with words: ``item, item_id, words, size, pieces``, where pieces have ``size`` words.

    Words and pieces are hashes.  Equal rows count once.
    """
    def cut(batches):
        hasher = word_hasher()
        for batch in batches:
            rows = []
            words, cuts = hasher.words(*utf8(batch.column("text")))
            sums = hasher.sequences(words)
            for item_id, a, b in zip(batch.column("item_id").to_pylist(), cuts.tolist(), cuts[1:].tolist()):
                if a < b:
                    size = min(PIECE_WORDS, b - a)
                    starts = np.arange(a, b - size + 1, size)
                    rows.append((item_id, words[a:b].view(np.int64), size, hasher.between(sums, starts, starts + size).view(np.int64)))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 4, kinds)],
                                             ["item_id", "words", "size", "pieces"])

    spark, path = items.sparkSession, fresh_dir(items.sparkSession, "benchmark-items")
    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").filter("text != ''").distinct()
    (rows.mapInArrow(freeing(cut), "item_id bigint, words array<bigint>, size int, pieces array<bigint>")
     .withColumn("item", F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path)


def piece_bitmap(pieces: DataFrame) -> np.ndarray:
    """The bitmap of all pieces: the first bits of a hash give its place.  At most 2^19 numbers come to the driver."""
    place = F.shiftrightunsigned("piece", 64 - BITMAP_BITS)
    found = (pieces.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))).alias("bits")).toPandas())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def possible_pieces(docs: DataFrame, bitmap: np.ndarray, sizes: list[int]) -> DataFrame:
    """The stored documents with runs of words that can be pieces: ``row, doc_id, text, runs``."""
    def find(batches):
        hasher = word_hasher()
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            found = defaultdict(list)
            for first, last in blocks(bounds):
                words, cuts = hasher.words(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
                sums = hasher.sequences(words)
                for size in sizes:
                    starts = np.arange(max(0, len(words) - size + 1))
                    values = hasher.between(sums, starts, starts + size)
                    hits = np.flatnonzero(marked(bitmap, values))
                    text = np.searchsorted(cuts, hits, "right") - 1
                    inside = hits + size <= cuts[text + 1]
                    for t, k, value in zip(text[inside].tolist(), hits[inside].tolist(), values[hits[inside]].view(np.int64).tolist()):
                        found[first + t].append({"piece": value, "place": k - int(cuts[t])})
            rows = batch.select(["row", "doc_id", "text"]).take(pa.array(list(found), pa.int64()))
            runs = pa.array(list(found.values()), pa.list_(pa.struct([("piece", pa.int64()), ("place", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*rows.columns, runs], ["row", "doc_id", "text", "runs"])

    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "possible-passages")
    (docs.select("row", F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .mapInArrow(freeing(find), "row bigint, doc_id bigint, text string, runs array<struct<piece: bigint, place: int>>").write.parquet(path))
    return spark.read.parquet(path)


def stretches(begins: list[int], before: int, after: int, n_words: int) -> list[tuple[int, int, list[int]]]:
    """Join the surroundings of an item's possible beginnings where they overlap: first word, last (exclusive), beginnings."""
    out: list[tuple[int, int, list[int]]] = []
    for k in sorted(begins):
        a, b = max(0, k - before), min(n_words, k + after)
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]), [*out[-1][2], k])
        elif a < b:
            out.append((a, b, [k]))
    return out


def cut_stretches(batches):
    """For each document and item that share a piece: the texts in which the item may stand."""
    hasher = word_hasher()
    for batch in batches:
        rows = []
        for row, doc_id, text, items in zip(*(batch.column(c) for c in ("row", "doc_id", "text", "items"))):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            begin, end = hasher.word_spans(data, np.array([0, len(data)]))
            for x in items.as_py():
                budget = edit_budget(x["n_words"])
                for a, b, begins in stretches(x["begins"], budget, x["n_words"] + budget, len(begin)):
                    rows.append((row.as_py(), doc_id.as_py(), x["item"], data[begin[a]:end[b - 1]].tobytes().decode(), [k - a for k in begins]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                         ["row", "doc_id", "item", "stretch", "begins"])


def edit_budget(n_words: int) -> int:
    """How many words of an item may be changed: one less than it has pieces."""
    return n_words // min(PIECE_WORDS, n_words) - 1


def passages(pattern: list[int], words: list[int], begins: list[int]) -> list[tuple[int, int, int]]:
    """Where the pattern stands near its possible beginnings: number of edits, first word and last (exclusive)."""
    out, done, budget = [], 0, edit_budget(len(pattern))
    for k in begins:
        a, b = max(done, k - budget), min(len(words), k + len(pattern) + budget)
        if b <= a:
            continue
        window = words[a:b]
        ends = distances(pattern, window)
        if min(ends) <= budget:
            stop = ends.index(min(ends)) + 1
            back = distances(pattern[::-1], window[:stop][::-1])
            out.append((min(ends), a + stop - 1 - back.index(min(back)), a + stop))
            done = a + stop
    return out


def confirm(batches):
    """Compare items with the texts in which they may stand."""
    hasher = word_hasher()
    for batch in batches:
        rows = []
        for row, doc_id, item_id, text, begins, pattern in zip(*(c.to_pylist() for c in batch.columns)):
            data = np.frombuffer(text.encode(), np.uint8)
            begin, end = hasher.word_spans(data, np.array([0, len(data)]))
            words = hasher.between(hasher.sums(data), begin, end).view(np.int64).tolist()
            rows += [(row, doc_id, item_id, n, data[begin[a]:end[b - 1]].tobytes().decode()) for n, a, b in passages(pattern, words, begins)]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 5, kinds)],
                                         ["row", "doc_id", "item_id", "n_edits", "passage"])


def passages_by_row(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row, doc_id, item_id, n_edits, passage`` for each passage in ``docs`` (``row, doc_id, text``)."""
    items = store_items(items)
    sizes = [r.size for r in items.select("size").distinct().collect()]  # at most PIECE_WORDS different ones
    pieces = items.select("item", "size", F.size("words").alias("n_words"), F.posexplode("pieces").alias("number", "piece"))
    near = possible_pieces(docs, piece_bitmap(pieces), sizes)
    begins = (near.select("row", F.explode("runs").alias("run")).select("row", "run.*").join(pieces, "piece")
              .groupBy("row", "item", "n_words").agg(F.collect_set(F.col("place") - F.col("number") * F.col("size")).alias("begins")))
    by_row = begins.groupBy("row").agg(F.collect_list(F.struct("item", "n_words", "begins")).alias("items"))
    found = (near.select("row", "doc_id", "text").join(by_row, "row")
             .mapInArrow(freeing(cut_stretches), "row bigint, doc_id bigint, item bigint, stretch string, begins array<int>"))
    return (found.join(items.select("item", "item_id", "words"), "item").select("row", "doc_id", "item_id", "stretch", "begins", "words")
            .mapInArrow(freeing(confirm), "row bigint, doc_id bigint, item_id bigint, n_edits int, passage string"))


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """A row for each benchmark passage in a document: ``doc_id, item_id, n_edits, passage``.

    Null and empty texts have no passages, neither as documents nor as items.  Repeated
    documents are each reported, also those without an id; equal items count once.  Other
    columns of both tables don't matter.
    """
    return passages_by_row(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), items).drop("row")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the texts that have a passage of any item.

    All columns are kept; null and empty texts stay.  ``docs`` is read twice, so it should be
    a stored table.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    found = passages_by_row(rows.select("row", "doc.doc_id", "doc.text"), items)
    return rows.join(found.select("row").distinct(), "row", "left_anti").select("doc.*")
