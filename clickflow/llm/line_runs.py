"""Delete runs of lines that an earlier document, or an earlier place, already has.

Lines get names, equal for equal lines.  Prefix doubling then names the runs of 2, 4, 8,
... lines that begin at each line from the names of their halves.  Names are hashes, so
equal runs get equal names in every task, without a round of sorting for each doubling.
Each line needs two runs that are just long enough to count: the one that begins there
and the one that ends there.  All places with such a run are an interval of the suffix
array whose common prefix is the run.  The first place of an interval stays, and every
other one is a copy.  In a maximal repeated run, every line but the last few begins a run
inside it, and the run that ends at its last line has the others, so copies cover all its
lines with words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickflow.llm.bytestrings import Hasher, blocks, free_memory, freeing, mixed, utf8
from clickflow.session import fresh_dir

MIN_WORDS = 10
LINE_FEED = 10


def run_names(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line that begins or ends a run of ``min_words`` words: its text, the run's name, first and last line.

    A run has as few lines as the words need, and is given once if that holds from both its ends.  Lines without a
    word don't count, but belong to a run around them.
    """
    hasher = Hasher(fold_case=False)
    data, bounds = utf8(texts)
    out = []
    for first, last in blocks(bounds):
        part, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        begin, end = hasher.word_spans(part, at)
        if not len(begin):
            continue
        feeds = np.flatnonzero(part == LINE_FEED)
        line = np.searchsorted(feeds, begin)  # line feeds before each word
        text = np.searchsorted(at, begin, "right") - 1
        new = np.flatnonzero(np.diff(line, prepend=-1) | np.diff(text, prepend=-1))
        ends = np.append(new[1:], len(begin))
        names = hasher.between(hasher.sums(part), begin[new], end[ends - 1])
        number = line[new] - np.searchsorted(feeds, at[text[new]])
        # the line in which the wanted number of words is reached
        stop = np.searchsorted(ends, new + min_words) + 1
        runs = np.flatnonzero((stop <= len(new)) & (text[new][np.minimum(stop, len(new)) - 1] == text[new]))
        # the last line from which the wanted number of words is reached at each line's end
        start = np.searchsorted(new, ends - min_words, "right") - 1
        last_lines = np.flatnonzero((start >= 0) & (text[new][start] == text[new]) & (stop[start] <= np.arange(len(new))))
        runs, stops = np.append(runs, start[last_lines]), np.append(stop[runs], last_lines + 1)
        length, name, size = stops - runs, np.zeros(len(runs), np.uint64), 1
        while len(runs) and size <= length.max():
            now = np.flatnonzero((length >= size) & (length < 2 * size))
            here, there = runs[now], runs[now] + length[now] - size
            name[now] = mixed(mixed(names[here] + length[now].astype(np.uint64)) * np.uint64(3) + names[there])
            names[:-size] = mixed(mixed(names[:-size]) * np.uint64(3) + names[size:])
            size *= 2
        out.append((text[new][runs] + first, name.view(np.int64), number[runs], number[stops - 1]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 4


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` and the ranges of ``lines`` that are later copies.  ``docs``: ``row, doc_id, text``."""
    spark = docs.sparkSession

    def find(batches):
        for batch in batches:
            text, name, start, stop = run_names(batch.column("text"), min_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)), batch.column("doc_id").take(pa.array(text)),
                 pa.array(name), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
                ["row", "doc_id", "name", "start", "stop"])

    path = fresh_dir(spark, "line-runs")
    docs.select("row", "doc_id", "text").mapInArrow(freeing(find), "row bigint, doc_id bigint, name bigint, start int, stop int").write.parquet(path)
    runs = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row", "start")
    intervals = runs.groupBy("name").agg(F.count("*").alias("places"), F.min(place).alias("first")).filter("places > 1")
    copies = runs.join(intervals, "name").filter((F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start")))
    return copies.groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("lines"))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    """Delete ranges of lines, given as first and last line number."""
    out = []
    for text, cut in zip(texts, ranges):
        if cut is not None and text is not None:
            lines = text.split("\n")
            edges = np.zeros(len(lines) + 1, np.int64)
            for x in cut:
                edges[x["start"]] += 1
                edges[x["stop"] + 1] -= 1
            text = "\n".join(x for x, covered in zip(lines, np.cumsum(edges)) if not covered)
        out.append(text)
    free_memory()
    return pd.Series(out, dtype=object)


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of line runs of at least ``min_words`` words deleted from ``text``.

    The first copy in order of ``doc_id`` stays (null ids come last, repeated rows in
    stored order).  Documents of which no text is left are dropped; null, empty and blank
    texts stay as they are.  All other columns are kept.  ``docs`` is read twice, so it
    should be a stored table.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    found = repeated_lines(rows.select("row", "doc.doc_id", "doc.text"), min_words)
    cut = rows.join(found, "row", "left").select("doc", "lines", without_lines("doc.text", "lines").alias("left_text"))
    return (cut.filter("lines is null or trim(both ' \\n\\t\\r' from left_text) != ''")
            .select(*[F.col("left_text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
