"""Group the spelling variants of words: which words differ by one letter, and which of them is the usual form.

A word's letters form a multiset, and one inserted, deleted or replaced letter changes at most
two of its elements.  The alphabet is cut into parts.  Two such words then have the same letters
in all but two parts, so a word gets a signature for every choice of two parts to leave out.
Joining equal signatures finds all pairs, and their edit distance is checked in the join.

Joins of word tables ask for a sort-merge join.  Spark judges a table by its compressed files,
which say little about the many signatures made from them, and would send them all through the driver.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.session import fresh_dir

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 4
FORM_RATIO = 5  # a usual form is at least so many times as frequent as its variant


def _lower(word: Column) -> Column:
    """The word with only A-Z in lower case; ``lower`` does that faster where no other capital stands."""
    other_capital = (F.octet_length(word) > F.length(word)) & word.rlike("[À-Þ]")
    return F.when(other_capital, F.translate(word, UPPER, LOWER)).otherwise(F.lower(word))


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5, typo_every: int | None = None) -> DataFrame:
    """``word, n``: the words of ``doc_id, text`` with enough letters that occur often enough.

    With ``typo_every``, a letter is left out of one occurrence in so many, chosen by a checksum
    of ``doc_id`` and the word.  A null text has no words, and a null id counts as empty.
    """
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":")).alias("name")
    runs = docs.select(name, F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))).alias("word"))
    words = runs.select("name", _lower(F.col("word")).alias("word"))
    if typo_every:
        words = words.select("word", F.crc32(F.concat("name", "word").cast("binary")).alias("h"))
        at = (F.col("h") % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = words.select(F.when(F.col("h") % typo_every == 0, cut).otherwise(F.col("word")).alias("word"))
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _parts(words: DataFrame, parts: int) -> list[str]:
    """The letters of all words dealt over the parts in turn by frequency, so that no part is much fuller.

    Only the alphabet comes to the driver, at most 116 letters.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    order = [r.letter for r in letters.orderBy(F.desc("count"), "letter").collect()]
    return ["".join(order[i::parts]) for i in range(parts)]


def _signed(words: DataFrame, parts: list[str], left_out: int, size: int) -> DataFrame:
    """A row for each signature of each word, as a number: all letters but those of some parts.

    One edit leaves the first or the last half of a word alone, so each choice of parts is signed
    once with each half.  ``size`` is the length that both words of a pair are taken to have.
    """
    sorted_letters = F.array_join(F.sort_array(F.split("word", "")), "")
    words = words.select("word", "n", sorted_letters.alias("letters"))
    half = F.floor((F.length("word") + size) / 2).cast("int")
    halves = [F.substring("word", F.lit(1), half), F.substring("word", F.length("word") - half + 1, half)]
    signatures = [F.xxhash64(F.lit(i), F.lit(side), F.length("word") + size, F.translate("letters", "".join(out), ""), edge)
                  for i, out in enumerate(combinations(parts, left_out)) for side, edge in enumerate(halves)]
    return words.select("word", "n", F.explode(F.array(*signatures)).alias("signature"))


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``word, n, other, other_n``: all pairs of words of ``word, n`` that are one edit apart, in both directions.

    A replaced letter may change two parts and leaves the length alone; a letter more changes one part.
    """
    dealt = _parts(words, parts)
    replaced, shorter, longer = (_signed(words, dealt, *x) for x in ((2, 0), (1, 0), (1, -1)))

    def pairs(one: DataFrame, two: DataFrame, order: Column) -> DataFrame:
        near = (F.col("one.signature") == F.col("two.signature")) & order & (F.levenshtein("one.word", "two.word", 1) == 1)
        return one.alias("one").join(two.alias("two").hint("merge"), near).select(
            F.struct("one.word", "one.n").alias("one"), F.struct("two.word", "two.n").alias("two"))

    found = pairs(replaced, replaced, F.col("one.word") < F.col("two.word")).unionAll(pairs(shorter, longer, F.lit(True))).distinct()
    ways = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("one", "two"), ("two", "one"))]
    return found.select(F.inline(F.array(*ways))).select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``word -> form`` to its end: each step doubles how far all words have come."""
    spark = forms.sparkSession
    ahead = forms.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(steps):
        path = fresh_dir(spark, "word-roots")
        ahead.write.parquet(path)
        ahead = spark.read.parquet(path)
        moving = ahead.where(F.col("word") != F.col("root"))
        ahead = ahead.join(moving.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
    return ahead


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``, with one row for each word.

    ``form`` is the most frequent word one edit away (of several, the first in code-point order), if it
    is at least ``ratio`` times as frequent; ``root`` is where following forms ends.  Frequencies grow
    by ``ratio`` along the way, which bounds its length.  An empty table gives no rows.
    """
    spark, path = words.sparkSession, fresh_dir(words.sparkSession, "word-forms")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word"))).alias("best"))
    usual = -F.col("best.rank") >= F.col("n") * ratio
    (words.join(best.hint("merge"), "word", "left")
     .select("word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
             F.when(usual, -F.col("best.rank")).alias("form_n")).write.parquet(path))
    forms = spark.read.parquet(path)
    most, least = forms.agg(F.max("n"), F.min("n")).first()
    longest = log(most / least, ratio) if most else 0
    return forms.join(_roots(forms, ceil(log2(longest + 1))).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, typo_every: int | None = None) -> DataFrame:
    """The words of ``doc_id, text`` with their usual forms; see :func:`count_words` and :func:`group_variants`."""
    path = fresh_dir(docs.sparkSession, "word-counts")
    count_words(docs, typo_every=typo_every).write.parquet(path)
    return group_variants(docs.sparkSession.read.parquet(path))
