"""Word counts over text lines.

Tokens are cut at single spaces with no case folding or clean-up, so
``Heam``, ``heam`` and ``heam,`` are three words and the empty token counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.prefix import (
    DEFAULT_ROWS_PER_BUCKET,
    BucketPlan,
    count_rows,
    running,
)
from clickflow.functions import tokens
from clickflow.operators.transforms import tokenize


def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """``word, count``: occurrences of every distinct token.

    A grouped count: partial counts are formed per task before the shuffle,
    so a frequent word costs one row per task, not one per occurrence.
    """
    return words.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(lines: DataFrame, line: str = "value") -> DataFrame:
    """``word, count`` over all tokens of ``lines``.

    Needs only the line text, so it also counts a plain text scan, which has
    no line key.
    """
    return word_count(lines.select(F.explode(tokens(line)).alias("word")))


def running_word_count(lines: DataFrame, line: str = "value", key: str = "line_id", *,
                       plan: BucketPlan | None = None,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``line_id, pos, word, count``: for every token, the word's count so far.

    Order is (line, position in the line).  The bucketed scan cuts on the line
    key, so the commonest word is spread over many tasks.
    """
    toks = tokenize(lines, line, key).select(key, "pos", "word")
    out = running(toks, ["word"], [key, "pos"], [count_rows("count")], plan=plan,
                  rows_per_bucket=rows_per_bucket)
    return out.select(key, "pos", "word", "count")


def file_keywords(lines: DataFrame, line: str = "value", file: str = "path") -> DataFrame:
    """``path, word, count, files, weight``: how much each word stands out in each file.

    ``weight`` is the word's count in the file times ln(all files / files with the word).
    Words are cut at single spaces; empty tokens don't count, but files without words do.
    """
    n_files = lines.select(file).distinct().count()
    words = lines.select(file, F.explode(F.split(line, " ")).alias("word")).where("word != ''")
    counts = words.groupBy(file, "word").agg(F.count(F.lit(1)).alias("count"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("count") * F.log(F.lit(float(n_files)) / F.col("files"))
    return counts.join(files, "word").select(file, "word", "count", "files", weight.alias("weight"))


def most_frequent_word(lines: DataFrame, line: str = "value", key: str = "line_id") -> DataFrame:
    """``word, count``: the most frequent token; on equal counts the word whose
    last occurrence comes latest in (line, position) order.

    Per word: count and last position (partial aggregation), then one global
    ``max`` of a struct, so no task ever holds more than a word list slice.
    """
    toks = tokenize(lines, line, key)
    per_word = toks.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"),
        F.max(F.struct(F.col(key).alias("line"), F.col("pos").alias("pos"))).alias("last"))
    best = per_word.agg(F.max(F.struct("count", "last", "word")).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        F.col("best.word").alias("word"), F.col("best.count").alias("count"))
