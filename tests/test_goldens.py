"""Small hand-checked inputs with their expected outputs.

The click samples are the classic tutorial inputs (three, seven and eight
clicks by Mary, Alice and Bob); ``TIES`` adds equal timestamps, disorder within
a user and tie-breaks between leaders.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.operators import distribution, event_time, running, transforms, wordcount
from clickflow.operators.clicklog import parse_clicks
from clickflow.operators.prefix import DEFAULT_ROWS_PER_BUCKET
from clickflow.schemas import CLICK

MIN = -9223372036854775808

CLICKS3A = [(1, "Mary", "./home", 1000), (2, "Alice", "./cart", 2000),
            (3, "Bob", "./prod?id=100", 3000)]
CLICKS3B = [(1, "Mary", "./home", 1000), (2, "Bob", "./cart", 2000),
            (3, "Alice", "./prod?id=100", 3000)]
CLICKS7 = [(1, "Mary", "./home", 1000), (2, "Alice", "./cart", 2000),
           (3, "Bob", "./prod?id=100", 3000), (4, "Bob", "./prod?id=1", 3300),
           (5, "Bob", "./home1", 3500), (6, "Bob", "./prod?id=2", 3800),
           (7, "Bob", "./prod?id=3", 4200)]
CLICKS8 = [(1, "Mary", "./home", 1000), (2, "Bob", "./cart", 2000),
           (3, "Alice", "./prod?id=100", 3000), (4, "Bob", "./prod?id=1", 3300),
           (5, "Bob", "./home", 3500), (6, "Alice", "./prod?id=200", 3200),
           (7, "Bob", "./prod?id=2", 3600), (8, "Bob", "./prod?id=3", 4200)]
TIES = [(1, "A", "u1", 2000), (2, "B", "u2", 1000), (3, "B", "u3", 1000),
        (4, "A", "u4", 3000), (5, "A", "u5", 2500), (6, "B", "u6", 500)]

# Expected per seq: A4 count, running max, A5 url, A6 url, A7 leader, T2 watermark.
EXPECTED = {
    "clicks7": [
        (1, 1000, "./home", "./home", ("Mary", 1), MIN),
        (1, 2000, "./cart", "./cart", ("Alice", 1), 999),
        (1, 3000, "./prod?id=100", "./prod?id=100", ("Bob", 1), 1999),
        (2, 3300, "./prod?id=100", "./prod?id=1", ("Bob", 2), 2999),
        (3, 3500, "./prod?id=100", "./home1", ("Bob", 3), 3299),
        (4, 3800, "./prod?id=100", "./prod?id=2", ("Bob", 4), 3499),
        (5, 4200, "./prod?id=100", "./prod?id=3", ("Bob", 5), 3799),
    ],
    "clicks8": [
        (1, 1000, "./home", "./home", ("Mary", 1), MIN),
        (1, 2000, "./cart", "./cart", ("Bob", 1), 999),
        (1, 3000, "./prod?id=100", "./prod?id=100", ("Alice", 1), 1999),
        (2, 3300, "./cart", "./prod?id=1", ("Bob", 2), 2999),
        (3, 3500, "./cart", "./home", ("Bob", 3), 3299),
        (2, 3200, "./prod?id=100", "./prod?id=200", ("Bob", 3), 3499),
        (4, 3600, "./cart", "./prod?id=2", ("Bob", 4), 3499),
        (5, 4200, "./cart", "./prod?id=3", ("Bob", 5), 3599),
    ],
    "ties": [
        (1, 2000, "u1", "u1", ("A", 1), MIN),
        (1, 1000, "u2", "u2", ("B", 1), 1999),
        (2, 1000, "u2", "u2", ("B", 2), 1999),
        (2, 3000, "u1", "u4", ("A", 2), 1999),
        (3, 3000, "u1", "u4", ("A", 3), 2999),
        (3, 1000, "u2", "u2", ("B", 3), 2999),
    ],
}
INPUTS = {"clicks7": CLICKS7, "clicks8": CLICKS8, "ties": TIES}


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("name", sorted(INPUTS))
@pytest.mark.parametrize("rows_per_bucket", [DEFAULT_ROWS_PER_BUCKET, 2])
def test_running_operators(spark, name, rows_per_bucket):
    df = spark.createDataFrame(INPUTS[name], CLICK)
    exp = EXPECTED[name]
    kw = {"rows_per_bucket": rows_per_bucket}
    assert by_seq(running.running_clicks(df, **kw), "clicks") == [(e[0],) for e in exp]
    assert by_seq(running.running_max(df, **kw), "timestamp", "url") == [(e[1], e[2]) for e in exp]
    assert by_seq(running.running_max_by(df, **kw), "timestamp", "url") == [
        (e[1], e[3]) for e in exp]
    assert by_seq(running.most_active_user(df, **kw), "user", "clicks") == [e[4] for e in exp]
    assert by_seq(event_time.watermark_audit(df, **kw), "watermark") == [(e[5],) for e in exp]


@pytest.mark.parametrize("name", sorted(INPUTS))
def test_final_forms_equal_last_running_value(spark, name):
    df = spark.createDataFrame(INPUTS[name], CLICK)
    last = {}
    for seq, user, url, ts in INPUTS[name]:
        last[user] = seq
    runs = {r["seq"]: r for r in running.running_max_by(df).collect()}
    finals = {r["user"]: r for r in running.running_max_by_final(df).collect()}
    for user, seq in last.items():
        assert finals[user]["seq"] == runs[seq]["best_seq"]
        assert finals[user]["timestamp"] == runs[seq]["timestamp"]
    leader = running.most_active_user_final(df).collect()
    final_leader = by_seq(running.most_active_user(df), "user", "clicks")[-1]
    assert [(leader[0]["user"], leader[0]["clicks"])] == [final_leader]


def test_projections_and_filters(spark):
    a = spark.createDataFrame(CLICKS3A, CLICK)
    assert by_seq(transforms.project_user(a), "user") == [("Mary",), ("Alice",), ("Bob",)]
    assert by_seq(transforms.pair_with_one(a), "user", "one") == [
        ("Mary", 1), ("Alice", 1), ("Bob", 1)]
    assert by_seq(transforms.filter_user(a, "Alice"), "seq") == [(2,)]
    assert by_seq(transforms.exclude_user(a, "Alice"), "seq") == [(1,), (3,)]
    b = spark.createDataFrame(CLICKS3B, CLICK)
    assert by_seq(transforms.filter_user(b, "Bob"), "seq") == [(2,)]
    flat = transforms.flatten_fields(a).orderBy("seq", "pos").collect()
    assert len(flat) == 9
    assert [r["value"] for r in flat[:3]] == ["Mary", "./home", "1000"]


def test_conditional_emit(spark):
    b = spark.createDataFrame(CLICKS3B, CLICK)
    out = transforms.conditional_emit(b, "Mary", "Bob").orderBy("seq", "pos").collect()
    assert [r["value"] for r in out] == [
        "Mary clicks ./home",
        "EventReview{user='Mary', url='./home', timestamp=1970-01-01 00:00:01.0}",
        "Bob",
        "Bob",
        "EventReview{user='Bob', url='./cart', timestamp=1970-01-01 00:00:02.0}",
        "EventReview{user='Alice', url='./prod?id=100', timestamp=1970-01-01 00:00:03.0}",
    ]


def test_words(spark):
    lines = spark.createDataFrame(
        [(1, "hello word"), (2, "hello flink"), (3, "hello java")], "line_id long, value string")
    counts = dict(wordcount.batch_word_count(lines).select("word", "count").collect())
    assert counts == {"hello": 3, "word": 1, "flink": 1, "java": 1}
    run = wordcount.running_word_count(lines).orderBy("line_id", "pos").collect()
    assert [(r["word"], r["count"]) for r in run] == [
        ("hello", 1), ("word", 1), ("hello", 2), ("flink", 1), ("hello", 3), ("java", 1)]
    assert wordcount.most_frequent_word(lines).collect()[0]["word"] == "hello"


def test_click_log_with_comma_separator(spark):
    log = ["Mary, ./home, 1000", "Alice, ./cart, 2000", "Bob, ./prod?id=100, 3000",
           "Bob, ./cart, 4000", "Bob, ./home, 5000", "Mary, ./home, 6000", "Bob, ./cart, 7000",
           "Bob, ./home, 8000", "Bob, ./prod?id=10, 9000"]
    lines = spark.createDataFrame(list(enumerate(log)), "line_id long, value string")
    parsed = parse_clicks(lines, sep=", ").where("ok")
    counts = dict(parsed.groupBy("user").count().collect())
    assert counts == {"Bob": 6, "Mary": 2, "Alice": 1}
    default = parse_clicks(lines).orderBy("line_id").first()
    assert (default["user"], default["url"], default["timestamp"]) == ("Mary,", "./home,", 1000)


def test_connect_and_distribution(spark):
    ints = spark.createDataFrame([(i, i) for i in (1, 2, 3)], "seq long, value int")
    longs = spark.createDataFrame([(i, i) for i in (1, 2, 3)], "seq long, value long")
    values = sorted(r["value"] for r in transforms.connect_streams(ints, longs).collect())
    assert values == ["1", "1", "2", "2", "3", "3"]

    eight = spark.createDataFrame([(i, i) for i in range(1, 9)], "seq long, value int")
    placed = distribution.partition_custom(eight, 4, distribution.modulo_partitioner(F.col("value")))
    got = {r["value"]: r["partition"] for r in placed.collect()}
    assert got == {v: v % 2 for v in range(1, 9)}

    # Each of k input partitions deals its rows in turn over the outputs, so
    # every output holds n/4 rows, give or take k.
    two = eight.repartition(2)
    spread = distribution.rescale(two, 4).groupBy("partition").count().collect()
    assert sum(r["count"] for r in spread) == 8
    assert all(2 - 2 <= r["count"] <= 2 + 2 for r in spread)

    copies = distribution.broadcast_rows(CLICKS8_DF(spark), 4)
    assert copies.count() == 32
    tagged = distribution.partition_index(copies, "at").where(F.col("at") != F.col("shard"))
    assert tagged.count() == 0


def CLICKS8_DF(spark):
    return spark.createDataFrame(CLICKS8, CLICK)


def test_url_view_count_two_second_windows(spark):
    from clickflow.operators.windows import url_view_count

    counts = url_view_count(CLICKS8_DF(spark), size=2000).collect()
    assert len(counts) == 8 and all(r["count"] == 1 for r in counts)
    starts = sorted(r["window_start"] for r in counts)
    assert starts == [0, 2000, 2000, 2000, 2000, 2000, 2000, 4000]
