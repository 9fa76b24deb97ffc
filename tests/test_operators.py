"""Laws of the placement, user-function and trace operators on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.plans import clicks, feeds, outputs
from helpers import rows_of


def test_partition_by_key_keeps_users_together(spark, small_dir):
    df = clicks.partition_by_key(spark, small_dir)
    assert df.count() == spark.read.parquet(f"{small_dir}/click_events.parquet").count()
    spread = df.groupBy("user").agg(F.countDistinct("partition").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert df.agg(F.min("partition"), F.max("partition")).first()[1] < 8


def test_partition_custom_places_rows(spark, small_dir):
    df = feeds.partition_custom(spark, small_dir)
    held = df.withColumn("at", F.spark_partition_id())
    assert held.where(F.col("at") != F.col("partition")).count() == 0
    assert df.where("partition = 2").count() == 0
    assert df.where("partition = 3 AND NOT (value < 0 AND value % 2 != 0)").count() == 0


def test_rescale_balance(spark, small_dir):
    df = feeds.rescale(spark, small_dir)
    n = df.count()
    k = spark.read.parquet(f"{small_dir}/int_feed.parquet").rdd.getNumPartitions()
    counts = [r["count"] for r in df.groupBy("partition").count().collect()]
    assert sum(counts) == n
    assert all(n / 4 - k <= c <= n / 4 + k for c in counts)


def test_broadcast_rows_every_partition_holds_all(spark, small_dir):
    df = feeds.broadcast_rows(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/int_feed.parquet").count()
    per = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sorted(r["count"] for r in per) == [n] * 4


def test_partition_index_counts(spark, small_dir):
    df = clicks.partition_index(spark, small_dir)
    assert df.count() == spark.read.parquet(f"{small_dir}/click_events.parquet").count()


def test_keyed_reduce_equals_running_clicks(spark, small_dir):
    assert rows_of(outputs.keyed_reduce(spark, small_dir)) == rows_of(
        clicks.running_clicks(spark, small_dir))


def test_process_rows_equals_conditional_emit(spark, small_dir):
    got = outputs.process_rows(spark, small_dir)
    assert rows_of(got.select("seq", "pos", "value")) == rows_of(
        clicks.conditional_emit(spark, small_dir))
    assert got.where("task < 0").count() == 0


def test_click_process_trace(spark, small_dir):
    trace = clicks.click_process_trace(spark, small_dir)
    messages = trace.select("seq", "pos", "value")
    assert rows_of(messages) == rows_of(clicks.conditional_emit(spark, small_dir))
    marks = trace.select("seq", "timestamp", "watermark").distinct()
    assert rows_of(marks) == rows_of(clicks.watermark_audit(spark, small_dir))


def test_user_functions_get_exact_integers(spark):
    from clickflow.operators import udf

    big = 2**53 + 1
    rows = spark.createDataFrame([("a", 1, big), ("a", 2, None), ("a", 3, 5), (None, 4, None), (None, 5, big)],
                                 "k string, seq long, v long")

    def largest(acc, row):
        return (max((x for x in (acc[0], row[0]) if x is not None), default=None),)

    want = {("a", 1, big), ("a", 2, big), ("a", 3, big), (None, 4, None), (None, 5, big)}
    for options in ({}, {"associative": True, "rows_per_bucket": 1}):
        folded = udf.keyed_reduce(rows, "k", "seq", largest, ["v"], "v long", **options)
        assert {tuple(r) for r in folded.collect()} == want
    same = udf.process_rows(rows, lambda row, _: [(row["seq"], row["v"])], "seq long, v long")
    assert {tuple(r) for r in same.collect()} == {(1, big), (2, None), (3, 5), (4, None), (5, big)}
