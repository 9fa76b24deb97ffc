"""Running aggregates equal a plain left fold, whatever the bucket width.

Random click lists (with null users, empty and padded names, equal and
decreasing timestamps) are folded in Python in seq order and compared with the
bucketed scan at several bucket widths.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import event_time, running
from clickflow.schemas import CLICK

MIN = -9223372036854775808
USERS = ["Velka", "velka", " Velka", "", None, "Tamsor", "Brisa"]


def make_clicks(seed: int, n: int):
    rng = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rng.randint(1, 5)
        user = rng.choice(USERS)
        url = rng.choice(["/a", "/b", None, "/search?q=" + "x" * rng.randint(0, 30)])
        ts = rng.choice([1000, 2000, 2000, 500, rng.randint(-5000, 9000)])
        rows.append((seq, user, url, ts))
    rng.shuffle(rows)
    return rows


def fold(rows):
    """Expected values by seq, from a left fold in seq order."""
    counts, firsts, tops, bests, expected = {}, {}, {}, {}, {}
    leader, seen = None, None
    for seq, user, url, ts in sorted(rows):
        counts[user] = counts.get(user, 0) + 1
        firsts.setdefault(user, url)
        tops[user] = max(tops.get(user, ts), ts)
        if user not in bests or ts > bests[user][0]:
            bests[user] = (ts, seq, url)
        cand = (counts[user], seq, user)
        if leader is None or cand[0] >= leader[0]:
            leader = cand
        watermark = MIN if seen is None else seen - 1
        seen = ts if seen is None else max(seen, ts)
        expected[seq] = dict(clicks=counts[user], url=firsts[user], top=tops[user],
                             best=bests[user], leader=(leader[2], leader[0]), wm=watermark)
    return expected


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("rows_per_bucket", [3, 17, 1_000_000])
def test_running_equals_fold(spark, seed, rows_per_bucket):
    rows = make_clicks(seed, 120)
    exp = fold(rows)
    df = spark.createDataFrame(rows, CLICK).repartition(5)
    kw = {"rows_per_bucket": rows_per_bucket}
    for r in running.running_clicks(df, **kw).collect():
        assert r["clicks"] == exp[r["seq"]]["clicks"]
    for r in running.running_max(df, **kw).collect():
        assert (r["url"], r["timestamp"]) == (exp[r["seq"]]["url"], exp[r["seq"]]["top"])
    for r in running.running_max_by(df, **kw).collect():
        assert (r["timestamp"], r["best_seq"], r["url"]) == exp[r["seq"]]["best"]
    for r in running.most_active_user(df, **kw).collect():
        assert (r["user"], r["clicks"]) == exp[r["seq"]]["leader"]
    for r in event_time.watermark_audit(df, **kw).collect():
        assert r["watermark"] == exp[r["seq"]]["wm"]


def test_late_clicks_against_fold(spark):
    rows = make_clicks(7, 200)
    exp = fold(rows)
    df = spark.createDataFrame(rows, CLICK)
    want = {}
    for seq, user, url, ts in rows:
        wm = exp[seq]["wm"]
        c = want.setdefault(user, [0, 0, None])
        c[0] += 1
        if ts <= wm:
            c[1] += 1
            lag = wm + 1 - ts
            c[2] = lag if c[2] is None else max(c[2], lag)
    got = {r["user"]: [r["clicks"], r["late"], r["max_lag"]]
           for r in event_time.late_clicks(df, rows_per_bucket=13).collect()}
    assert got == want


def test_empty_input(spark):
    df = spark.createDataFrame([], CLICK)
    assert running.running_clicks(df).count() == 0
    assert running.most_active_user_final(df).count() == 0
    assert event_time.watermark_audit(df).count() == 0


@pytest.mark.parametrize("rows_per_bucket", [3, 17])
def test_associative_keyed_reduce_equals_sequential(spark, rows_per_bucket):
    from clickflow.operators import udf

    rows = make_clicks(5, 150)
    df = spark.createDataFrame(rows, CLICK)

    def both(acc, row):
        # Count, largest timestamp and smallest seq: each part is associative.
        return (acc[0] + row[0], max(acc[1], row[1]), min(acc[2], row[2]))

    args = ("user", "seq", both, ["one", "timestamp", "seq_copy"],
            "n long, top long, first long")
    src = df.select("seq", "user", "timestamp", F.lit(1).cast("bigint").alias("one"),
                    F.col("seq").alias("seq_copy"))
    split = udf.keyed_reduce(src, *args, associative=True, rows_per_bucket=rows_per_bucket)
    plain = udf.keyed_reduce(src, *args)
    assert split.count() == len(rows)
    assert sorted(map(tuple, split.collect()), key=repr) == \
        sorted(map(tuple, plain.collect()), key=repr)


def test_keys_that_fit_one_bucket_are_folded_once(spark):
    from clickflow.operators import udf

    rows = spark.createDataFrame([(f"u{i % 10}", i, 1) for i in range(200)], "user string, seq long, one long")
    calls = spark.sparkContext.accumulator(0)

    def add(acc, row):
        calls.add(1)
        return (acc[0] + row[0],)

    folded = udf.keyed_reduce(rows, "user", "seq", add, ["one"], "n long", associative=True, rows_per_bucket=50)
    assert sorted(map(tuple, folded.collect())) == sorted((f"u{i % 10}", i, i // 10 + 1) for i in range(200))
    assert calls.value == 200 - 10  # the first row of each key is a result as it is


def test_buckets_stay_even_with_outliers_and_dense_stretches(spark):
    """A thousand neighbouring values, a sparse stretch and one far outlier."""
    from clickflow.operators.prefix import count_rows, plan_buckets, running

    seqs = [*range(1000), *range(10_000, 110_000, 1000), 10**15]
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long")
    plan = plan_buckets(rows, "seq", rows_per_bucket=100)
    sizes = [r["count"] for r in plan.with_bucket(rows, "seq").groupBy("_bucket").count().collect()]
    assert max(sizes) <= 110 and sum(sizes) == len(seqs)
    counted = running(rows, [], "seq", [count_rows("n")], plan=plan)
    assert sorted(map(tuple, counted.collect())) == [(s, k + 1) for k, s in enumerate(seqs)]
