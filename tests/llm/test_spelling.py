"""Spelling variants against a comparison of every word with every other."""

import random
import re
import zlib
from collections import Counter

from clickflow.llm.spelling import group_variants, near_words, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """Whether one letter is inserted, deleted or replaced."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    close = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= 5 * counts[w] else None for w, vs in close.items()}
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(close[w]), counts.get(form[w])))
    return rows


def test_all_pairs_one_edit_apart_are_found(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(6, 8))) for _ in range(300)}
    counts = {w: rng.choice([5, 5, 6, 25, 30, 150, 4000]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in group_variants(df).collect()} == expected(counts)


def test_words_are_counted_with_their_typos(spark):
    rng = random.Random(4)
    stock = ["Wörterbuch", "worterbuch", "ÉCOLES", "Écoles", "letter", "letters", "better", "short", "x÷yz×w"]
    docs = [(i if i else None, " ".join(rng.choices(stock, k=60)), "n") for i in range(40)] + [(41, None, ""), (42, "", None), (42, "a1b", "")]
    counts = Counter()
    for doc_id, text, _ in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 7 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    df = spark.createDataFrame(docs, "doc_id bigint, text string, word string")
    got = {tuple(r) for r in spelling_variants(df, typo_every=7).collect()}
    assert got == expected({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def test_word_tables_stay_off_the_driver(spark, work):
    spark.range(50_000).selectExpr("concat('word', id) AS word", "id AS n").write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    for joined in (near_words(words), group_variants(words.limit(100))):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
