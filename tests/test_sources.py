"""Text scan and stream, labelled sink and stream-side operators."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickflow.operators import transforms, wordcount
from clickflow.plans import streams, text
from clickflow.sources.sinks import label_text, write_text
from clickflow.sources.text import text_scan, text_stream
from clickflow.streaming import jobs
from clickflow.streaming.sources import file_stream
from helpers import rows_of


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))


def test_text_scan_word_count(spark, work):
    _write_lines(f"{work}/in", "words.txt", ["hello word", "hello flink", "hello java"])
    lines = text_scan(spark, f"{work}/in")
    assert lines.count() == 3 and lines.where(F.col("path").endswith("words.txt")).count() == 3
    counts = dict(wordcount.word_count(transforms.tokenize(
        lines.withColumn("line_id", F.monotonically_increasing_id()))).collect())
    assert counts == {"hello": 3, "word": 1, "flink": 1, "java": 1}


def test_text_stream_is_bounded_with_available_now(spark, work):
    _write_lines(f"{work}/in", "a.txt", ["a b", "b"])
    stream = text_stream(spark, f"{work}/in", max_files_per_trigger=1)
    q = stream.writeStream.format("parquet").option("path", f"{work}/out") \
        .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start()
    jobs.run_to_end(q)
    assert sorted(r["value"] for r in spark.read.parquet(f"{work}/out").collect()) == ["a b", "b"]


def test_labelled_text_sink(spark, work):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "seq long, value string")
    labelled = label_text(df, "max:").unionByName(label_text(df, "maxBy:"))
    write_text(labelled, f"{work}/text")
    lines = sorted(r["value"] for r in spark.read.text(f"{work}/text").collect())
    assert lines == ["max:> x", "max:> y", "maxBy:> x", "maxBy:> y"]


def test_connect_streams_on_streams(spark, work):
    from clickflow.schemas import INT_DRAW, READING

    spark.createDataFrame([(1, 0, 5), (2, 1, None)], INT_DRAW).write.parquet(f"{work}/ints")
    spark.createDataFrame([(1, -9223372036854775808, 0)], READING).write.parquet(f"{work}/longs")
    merged = transforms.connect_streams(file_stream(spark, f"{work}/ints", INT_DRAW),
                                        file_stream(spark, f"{work}/longs", READING))
    q = merged.writeStream.format("parquet").option("path", f"{work}/out") \
        .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start()
    jobs.run_to_end(q)
    got = sorted((r["source"], r["seq"], r["value"])
                 for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("int", 1, "5"), ("int", 2, None), ("long", 1, "-9223372036854775808")]


def test_a_named_broker_is_subscribed_to(spark, small_dir):
    # No broker or connector is at hand, so the subscription itself is where this ends.
    spark.conf.set(streams.BROKER_KEY, "broker.invalid:9092")
    try:
        with pytest.raises(AnalysisException, match="(?i)kafka"):
            streams.kafka_click_read(spark, small_dir)
    finally:
        spark.conf.unset(streams.BROKER_KEY)


def test_text_file_word_count_splits_every_line_end(spark, work):
    folder = f"{work}/texts"
    os.makedirs(folder)
    # Lines made up for the test, ended by LF, CR LF and CR, one with a double space.
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("b a\r\nc  a\rd\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("a\n\n")
    got = dict(text.text_file_word_count(spark, folder).collect())
    assert got == {"a": 3, "b": 1, "c": 1, "": 2, "d": 1}


def test_a_table_stored_as_a_folder_streams_whole(spark, small_dir, work):
    from clickflow.streaming.sources import table_stream

    spark.read.parquet(f"{small_dir}/text_lines.parquet").repartition(3).write.parquet(f"{work}/text_lines.parquet")
    for folder in (small_dir, work):
        name = f"lines_{len(folder)}"
        query = (table_stream(spark, folder, "text_lines").writeStream.format("memory").queryName(name)
                 .option("checkpointLocation", f"{work}/{name}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(name).count() == spark.read.parquet(f"{small_dir}/text_lines.parquet").count() > 0


def test_jobs_that_share_a_table_stage_apart():
    from clickflow.sources.jdbc import RelationalTarget

    target = RelationalTarget("clicks", url="jdbc:example:none")
    assert target.stage_table("first", 0) != target.stage_table("second", 0)
    assert target.column_types is None
