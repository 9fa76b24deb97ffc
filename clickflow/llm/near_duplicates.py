"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets are one from the start.  The others get a MinHash signature,
each coordinate of which combines three minima, and are posted under each pair of
coordinate and value.  Texts that meet in a posting list, directly or through others, form a
family.  Inside a family the matching coordinates of each text with the others are counted;
pairs above a match threshold are confirmed on their full sets, and texts that are linked
already are skipped.  Families of any size are compared whole: large ones are dealt out as
pairs of blocks, each of bounded size.

The chance to miss a pair at the similarity asked for (0.8) is below one in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import Hasher, blocks, freeing, mixed, utf8
from clickflow.session import fresh_dir

COORDINATES, MINIMA, MATCHES = 24, 3, 2
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, size: int):
    """For blocks of texts: the first text, the sorted distinct shingles of all its texts, and each text's bounds.

    A text with fewer words than a shingle has one, of all its words; one without words has none.
    """
    hasher = Hasher()
    data, bounds = utf8(texts)
    for first, last in blocks(bounds):
        words, cuts = hasher.words(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        n = np.diff(cuts)
        begin = np.arange(len(words))
        text = np.repeat(np.arange(last - first), n)
        stop = np.minimum(begin + size, cuts[text + 1]) if len(words) else begin
        keep = (stop - begin == size) | (begin == cuts[text]) if len(words) else begin > 0
        begin, stop, text = begin[keep], stop[keep], text[keep]
        values = hasher.between(hasher.sequences(words), begin, stop)
        order = np.lexsort((values, text))
        values, text = values[order], text[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
        yield first, values[new], np.searchsorted(text[new], np.arange(last - first + 1))


def signatures(sets: np.ndarray, split: np.ndarray) -> np.ndarray:
    """A row of coordinates for each set that isn't empty."""
    factors = np.random.default_rng(7).integers(1, 2**63, COORDINATES * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    starts = split[:-1][np.diff(split) > 0]
    spread = mixed(sets)
    out = np.zeros((len(starts), COORDINATES), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k // MINIMA] = mixed(out[:, k // MINIMA] + np.minimum.reduceat(spread * factor, starts)) if len(starts) else 0
    return out


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``a``, ``b``: the smallest node that each node ``a`` of undirected edges is connected to, itself excluded.

    Every round links each node's neighbours to the smallest of them.  Rounds are written
    tables, so a lost executor costs no more than one.
    """
    def write(found: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "components")
        found.distinct().write.parquet(path)
        found = spark.read.parquet(path)
        return found, tuple(found.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first())

    edges, now = write(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b"))
    before = None
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*").filter("a != b")
        (edges, now), before = write(smaller), now
    return edges


def linked(sets: list[np.ndarray], signs: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts of a family which are connected by pairs of at least ``percent`` similarity.

    ``side`` is 0 or 1 for texts of two blocks, which are compared with each other only, or 2 for all with all.
    """
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    group, links = np.arange(len(sets)), []
    marks = np.zeros(int(ids.max()) + 1, np.int64)
    for x in range(1, len(sets)):
        other = np.flatnonzero((group[:x] != group[x]) & ((side[:x] != side[x]) | (side[x] == 2))
                               & (100 * np.minimum(sizes[:x], sizes[x]) >= percent * np.maximum(sizes[:x], sizes[x])))
        other = other[(signs[other] == signs[x]).sum(1) >= MATCHES]
        if not len(other):
            continue
        own = ids[ends[x] - sizes[x]:ends[x]]
        marks[own] = 1
        at = np.concatenate([[0], np.cumsum(sizes[other])])
        places = np.arange(at[-1]) + np.repeat(ends[other] - sizes[other] - at[:-1], sizes[other])
        shared = np.add.reduceat(marks[ids[places]], at[:-1])
        marks[own] = 0
        for y in other[100 * shared >= percent * (sizes[other] + sizes[x] - shared)].tolist():
            if group[y] != group[x]:
                links.append((x, y))
                group[group == group[y]] = group[x]
    return links


def duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, kept`` for each document.  ``docs``: ``row, doc_id, text``.

    Documents are in one group when links of at least ``percent`` similarity connect them.
    ``component_id`` is the smallest ``doc_id`` of the group, and the first document with it
    is kept.  Texts without a word (null, empty or blank) are linked with nothing.  Rows
    with a null ``doc_id`` take part, and are kept only when no other row of the group has
    an id.  ``docs`` is read twice, so it should be a stored table; ``row`` is unique.
    """
    spark = docs.sparkSession
    docs = docs.select("row", "doc_id", "text")

    def sign(batches):
        for batch in batches:
            for first, sets, split in shingle_sets(batch.column("text"), shingle_words):
                sizes = np.diff(split)
                full = np.flatnonzero(sizes)
                same, coordinates = np.zeros(len(sizes), np.uint64), np.zeros((len(sizes), COORDINATES), np.uint64)
                if len(full):
                    same[full] = np.add.reduceat(mixed(sets + np.uint64(1)), split[full])
                    coordinates[full] = signatures(sets, split)
                here = batch.slice(first, len(sizes))
                yield pa.RecordBatch.from_arrays([
                    here.column("row"), here.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(same.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES), pa.array(coordinates.ravel().view(np.int64)))],
                    ["row", "doc_id", "n_shingles", "same", "coordinates"])

    path = fresh_dir(spark, "signatures")
    docs.mapInArrow(freeing(sign), "row bigint, doc_id bigint, n_shingles bigint, same bigint, coordinates array<bigint>").write.parquet(path)
    signed = spark.read.parquet(path)

    texts = (signed.filter("n_shingles > 0").groupBy("same", "n_shingles")
             .agg(F.min(F.struct("row", "coordinates")).alias("first")).select("first.*", "n_shingles"))
    postings = texts.select("row", F.posexplode("coordinates").alias("coordinate", "value"))
    lists = postings.groupBy("coordinate", "value").agg(F.min("row").alias("b"), F.max("row").alias("last")).filter("b != last")
    families = components(spark, postings.join(lists, ["coordinate", "value"]).select(F.col("row").alias("a"), "b"))
    members = families.union(families.select("b", "b").distinct()).toDF("row", "family")
    members = members.join(texts, "row")
    n_blocks = (members.groupBy("family").agg(F.sum("n_shingles").alias("all_shingles"))
                .select("family", F.ceil(F.col("all_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    members = members.join(n_blocks, "family").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    # each block meets each other one once, and itself
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least("block", k).alias("low"), F.greatest("block", k).alias("high"),
        F.when(k == F.col("block"), 2).when(F.col("block") < k, 0).otherwise(1).alias("side")))
    dealt = (docs.select("row", "text").join(members.select("row", "family", "coordinates", F.explode(tasks).alias("task")), "row")
             .select("family", "task.*", "row", "text", "coordinates"))

    def confirm(batches):
        key, rows, sets, signs, sides = None, [], [], [], []

        def links():
            found = linked(sets, np.array(signs), np.array(sides), percent) if len(rows) > 1 else []
            return [(rows[x], rows[y]) for x, y in found]

        for batch in batches:
            out = []
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("family", "low", "high"))))
            ids, side = batch.column("row").to_pylist(), batch.column("side").to_pylist()
            coordinates = batch.column("coordinates").flatten().to_numpy().reshape(-1, COORDINATES)
            for first, found, split in shingle_sets(batch.column("text"), shingle_words):
                for k, (a, b) in enumerate(zip(split.tolist(), split[1:].tolist()), first):
                    if keys[k] != key:
                        out += links()
                        key, rows, sets, signs, sides = keys[k], [], [], [], []
                    rows.append(ids[k])
                    sets.append(found[a:b].copy())
                    signs.append(coordinates[k])
                    sides.append(side[k])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else ((), ()))], ["a", "b"])
        last = links()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*last) if last else ((), ()))], ["a", "b"])

    groups = components(spark, dealt.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high", "row")
                        .mapInArrow(freeing(confirm), "a bigint, b bigint"))
    of_text = (texts.select(F.col("row").alias("a")).join(groups, "a", "left").select(F.col("a").alias("first_row"), F.coalesce("b", "a").alias("component")))
    first_rows = signed.filter("n_shingles > 0").groupBy("same", "n_shingles").agg(F.min("row").alias("first_row"))
    named = (signed.drop("coordinates").join(first_rows.join(of_text, "first_row"), ["same", "n_shingles"], "left")
             .withColumn("component", F.coalesce("component", "row")))
    order = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row")
    kept = named.groupBy("component").agg(F.min(order).alias("first"))
    return named.join(kept, "component").select("row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
                                                (F.col("row") == F.col("first.row")).alias("kept"))


def remove_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; see :func:`duplicate_groups`.  All columns are kept."""
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    groups = duplicate_groups(rows.select("row", "doc.doc_id", "doc.text"), shingle_words, percent)
    return rows.join(groups.filter("not kept").select("row"), "row", "left_anti").select("doc.*")
