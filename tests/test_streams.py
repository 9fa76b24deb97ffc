"""Stream jobs equal their table forms across micro-batches and a restart.

Each test writes small click (or line) files into a watched folder in
arrival order, runs the job on the first files, stops it, adds the rest and
restarts it from the same checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.operators import event_time, running, wordcount
from clickflow.plans import streams
from clickflow.schemas import CLICK, CLICK_LOG, KAFKA_RECORD, TEXT_LINE
from clickflow.sources.jdbc import RelationalTarget
from clickflow.sources.kafka import TopicSink, header
from clickflow.sources.text import log_stream
from clickflow.streaming import jobs
from clickflow.streaming.batches import BatchTable
from clickflow.streaming.sources import file_stream
from helpers import rows_of
from test_prefix_property import make_clicks


class Feed:
    """Files released into an inbox in order, with increasing modification times."""

    def __init__(self, spark, root, rows, schema, order, files=4):
        self.spark, self.inbox, self.schema = spark, os.path.join(root, "inbox"), schema
        os.makedirs(self.inbox)
        rows = sorted(rows, key=lambda r: r[order])
        size = -(-len(rows) // files)
        self.chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
        self.sent = 0

    def release(self, count):
        for chunk in self.chunks[self.sent:self.sent + count]:
            path = os.path.join(self.inbox, f"part-{self.sent:04d}")
            self.spark.createDataFrame(chunk, self.schema).coalesce(1).write.parquet(path + ".tmp")
            src = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
            os.rename(os.path.join(path + ".tmp", src), path + ".parquet")
            stamp = 1_000_000 + self.sent
            os.utime(path + ".parquet", (stamp, stamp))
            self.sent += 1

    def stream(self):
        return file_stream(self.spark, self.inbox, self.schema, max_files_per_trigger=1,
                           glob="*.parquet")


def two_phase(feed, start):
    feed.release(2)
    jobs.run_to_end(start(feed.stream()))
    feed.release(len(feed.chunks))
    jobs.run_to_end(start(feed.stream()))


@pytest.fixture()
def clicks_feed(spark, work):
    rows = make_clicks(11, 80)
    return rows, Feed(spark, work, rows, CLICK, 0)


def test_running_streams_equal_tables(spark, work, clicks_feed):
    rows, feed = clicks_feed
    table = spark.createDataFrame(rows, CLICK)
    outs = {}
    for name, start in [("clicks", jobs.start_running_clicks), ("max", jobs.start_running_max),
                        ("max_by", jobs.start_running_max_by)]:
        outs[name] = (f"{work}/{name}/out", f"{work}/{name}/ck", start)
    feed.release(2)
    for out, ck, start in outs.values():
        jobs.run_to_end(start(feed.stream(), out, ck))
    feed.release(len(feed.chunks))
    for out, ck, start in outs.values():
        jobs.run_to_end(start(feed.stream(), out, ck))
    read = {k: jobs.read_rows(spark, v[0]) for k, v in outs.items()}
    assert rows_of(read["clicks"]) == rows_of(running.running_clicks(table))
    assert rows_of(read["max"]) == rows_of(running.running_max(table))
    assert rows_of(read["max_by"]) == rows_of(running.running_max_by(table))


def test_carried_streams_equal_tables(spark, work, clicks_feed):
    rows, feed = clicks_feed
    table = spark.createDataFrame(rows, CLICK)
    two_phase(feed, lambda s: jobs.start_most_active_user(s, f"{work}/lead", f"{work}/lead_ck"))
    assert rows_of(BatchTable(f"{work}/lead").read(spark)) == rows_of(
        running.most_active_user(table))


def test_watermark_stream_equals_table(spark, work, clicks_feed):
    rows, feed = clicks_feed
    table = spark.createDataFrame(rows, CLICK)
    two_phase(feed, lambda s: jobs.start_watermark_audit(s, f"{work}/wm", f"{work}/wm_ck"))
    got = BatchTable(f"{work}/wm").read(spark).select("seq", "timestamp", "watermark")
    assert rows_of(got) == rows_of(event_time.watermark_audit(table))


def test_upserted_tables(spark, work, clicks_feed):
    rows, feed = clicks_feed
    table = spark.createDataFrame(rows, CLICK)

    def start(s):
        a = jobs.start_clicks_per_user(s, f"{work}/per_user", f"{work}/per_user_ck")
        jobs.run_to_end(a)
        return jobs.start_current_top_user(s, f"{work}/top", f"{work}/top_ck")

    two_phase(feed, start)
    per_user = jobs.read_upserted(spark, f"{work}/per_user", ["user"])
    assert rows_of(per_user.select("user", "clicks")) == rows_of(running.running_clicks_final(table))
    top = jobs.read_current_top_user(spark, f"{work}/top")
    assert rows_of(top) == rows_of(running.most_active_user_final(table))


def test_db_load_stream_writes_each_click_once(spark, work, clicks_feed):
    rows, feed = clicks_feed
    target = RelationalTarget("clicks", folder=f"{work}/table")
    two_phase(feed, lambda s: jobs.start_click_db_load(s, target, f"{work}/db_ck"))
    assert rows_of(target.read(spark)) == rows_of(
        spark.createDataFrame(rows, CLICK).select("user", "url"))


def test_word_count_streams(spark, work):
    # Lines made up for the test, with doubled, leading and trailing spaces.
    lines = [(i, v) for i, v in enumerate(
        ["a b a", "", "  ", "b  c ", " a", "c c c", "x\ty a", "a"] * 3)]
    feed = Feed(spark, work, [(i, "f", v) for i, v in lines], TEXT_LINE, 0)
    table = spark.createDataFrame(lines, "line_id long, value string")

    def start(s):
        jobs.run_to_end(jobs.start_continuous_word_count(s, f"{work}/wc", f"{work}/wc_ck"))
        return jobs.start_running_word_count(s, f"{work}/rwc", f"{work}/rwc_ck")

    two_phase(feed, start)
    assert rows_of(jobs.read_upserted(spark, f"{work}/wc", ["word"]).select("word", "count")) == \
        rows_of(wordcount.batch_word_count(table))
    assert rows_of(jobs.read_rows(spark, f"{work}/rwc")) == rows_of(
        wordcount.running_word_count(table))


def test_topic_etl(spark, work):
    # Messages made up for the test; one is not valid UTF-8, one is a tombstone.
    values = [b"Velka /a 1000", b"Bob /b 2000 extra", b"bad line", None,
              b"\xff\xfeVelka /c 3000", b"Tamsor /d 12.5", b"Ann /e 4000\r"]
    import datetime

    at = datetime.datetime(2026, 5, 4)
    rows = [(None, v, "clicks", i % 2, i, at, 0) for i, v in enumerate(values)]
    feed = Feed(spark, work, rows, KAFKA_RECORD, 4, files=2)
    sink = TopicSink("events", folder=f"{work}/events")
    target = RelationalTarget("clicks", folder=f"{work}/table")

    def start(s):
        jobs.run_to_end(jobs.start_kafka_click_etl(s, sink, f"{work}/q1", f"{work}/etl_ck"))
        return jobs.start_topic_click_db_load(s, target, f"{work}/q2", f"{work}/db_ck")

    two_phase(feed, start)
    published = sink.folder.read(spark).select(
        header("source_offset").cast("long").alias("o"), F.col("value").cast("string").alias("v"))
    got = dict((r["o"], r["v"]) for r in published.collect())
    assert sorted(got) == [0, 1, 4, 6]
    assert got[0] == "EventReview{user='Velka', url='/a', timestamp=1970-01-01 00:00:01.0}"
    assert got[4].startswith("EventReview{user='��Velka'")
    assert BatchTable(f"{work}/q1").read(spark).count() == 3
    assert sorted(r["url"] for r in target.read(spark).collect()) == ["/a", "/b", "/c", "/e"]


def test_replayed_batch_is_skipped(spark, work):
    table = BatchTable(f"{work}/t")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert table.write(df, 0)
    assert not table.write(df, 0)
    assert table.read(spark).count() == 2


def test_half_written_attempt_is_not_read(spark, work):
    table = BatchTable(f"{work}/t")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    # An attempt that stopped after its rows landed but before its commit marker.
    (df.withColumn("batch_id", F.lit(0).cast("bigint")).withColumn("attempt", F.lit("adead"))
       .write.partitionBy("batch_id", "attempt").parquet(table.path))
    assert table.write(df, 0)
    assert table.read(spark).count() == 2
    assert table.latest(spark).count() == 2
    assert not table.write(df, 0)


def test_a_batch_writes_the_state_of_its_own_keys(spark, work):
    rows = [(i, f"user{i // 10}" if i % 10 else None, "/a", i) for i in range(50)]
    feed = Feed(spark, work, rows, CLICK, 0, files=5)
    feed.release(5)
    jobs.run_to_end(jobs.start_running_clicks(feed.stream(), f"{work}/out", f"{work}/ck"))
    state = BatchTable(f"{work}/out/_state").read(spark, keep_batch_id=True)
    assert sorted((r.batch_id, r.user or "", r.clicks) for r in state.collect()) == sorted(
        [(b, f"user{b}", 9) for b in range(5)] + [(b, "", b + 1) for b in range(5)])
    assert rows_of(jobs.read_rows(spark, f"{work}/out")) == rows_of(
        running.running_clicks(spark.createDataFrame(rows, CLICK)))


@pytest.mark.parametrize("options", [{"associative": False}, {"associative": True, "rows_per_bucket": 5}])
def test_folds_go_on_over_batches_and_a_restart(spark, work, options):
    """One user sends a third of all clicks; small buckets spread these over tasks."""
    rows = [(i, [None, "hot", f"u{i % 7}"][i % 3], None if i % 5 == 0 else f"/{i}", 2**62 + i * 37 % 50) for i in range(90)]
    feed = Feed(spark, work, rows, CLICK, 0)

    def start(source):
        counted = source.withColumn("clicks", F.lit(1).cast("bigint"))
        return jobs.start_keyed_reduce(counted, "user", "seq", streams.later_click, ["clicks", "url", "timestamp"],
                                       "clicks bigint, url string, timestamp bigint", f"{work}/out", f"{work}/ck", **options)

    two_phase(feed, start)
    expected, last = [], {}
    for seq, user, url, at in rows:
        last[user] = streams.later_click(last[user], (1, url, at)) if user in last else (1, url, at)
        expected.append((seq, user, *last[user]))
    got = jobs.read_rows(spark, f"{work}/out").select("seq", "user", "clicks", "url", "timestamp")
    assert sorted(map(tuple, got.collect())) == expected


def test_redelivered_clicks_pass_once(spark, work):
    # Clicks made up for the test: copies within a file, in later files and after the restart.
    kinds = [("Ann", "/a", 1), ("ann", "/a", 1), ("Ann", None, 1), (None, None, 1), ("Ann ", "/a", 1), ("Ann", "/a", -5)]
    rows = [(i, *kinds[i * i % 11 % 6]) for i in range(40)] + [(40, "new", "/a", 1), (41, "new", "/a", 1)]
    feed = Feed(spark, work, rows, CLICK, 0)
    two_phase(feed, lambda s: jobs.start_click_dedup(s, f"{work}/out", f"{work}/ck"))
    first = {}
    for seq, *click in rows:
        first.setdefault(tuple(click), seq)
    got = jobs.read_rows(spark, f"{work}/out").select("seq", "user", "url", "timestamp")
    assert sorted(map(tuple, got.collect())) == sorted((seq, *click) for click, seq in first.items())


def test_log_files_are_numbered_over_their_blocks(spark, work):
    """Files of several blocks and folders, in two groups with a restart between."""
    inbox, expected, bad = f"{work}/in box+1", [], []

    def add(name, lines, end="\n"):
        path = os.path.join(inbox, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path + ".tmp", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + end)
        os.rename(path + ".tmp", path)
        for number, line in enumerate(lines, 1):
            fields = line.split(" ")
            if len(fields) >= 3 and fields[2].strip().isdigit():
                expected.append((name, number, fields[0], fields[1], int(fields[2])))
            else:
                bad.append((name, number, line))

    def run():
        jobs.run_to_end(jobs.start_click_log_folder(log_stream(spark, inbox), f"{work}/out", f"{work}/bad", f"{work}/ck"))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        add("web 1/a+b%.log", [f"user{i} /p?{'x' * (i % 40)} {i}" + "\r" * (i % 3) for i in range(300)])
        add("é.log", ["", "Ann /a 5", "Ann  /a 5", "Ann\r/a 5 6", "Ann /a 5", "x y 1.5"], end="")
        run()
        add("web 1/c.log", ["Bob /b 7 later", "Bob /b"] * 60)
        run()
        run()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = jobs.read_rows(spark, f"{work}/out").select("path", "line_no", "user", "url", "timestamp")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert sorted(map(tuple, jobs.read_rows(spark, f"{work}/bad").select("path", "line_no", "value").collect())) == sorted(bad)


def test_rendered_log_lines_are_text_files(spark, work):
    rows = [(i, "f", line) for i, line in enumerate(["Ann /a 1000", "bad", "Bob /b 1230", "Ann /a 1000"])]
    feed = Feed(spark, work, rows, CLICK_LOG, 0, files=2)
    two_phase(feed, lambda s: jobs.start_click_log_etl(s, f"{work}/out", f"{work}/bad", f"{work}/ck"))
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(f"{work}/out/text")
    ann, bob = ("EventReview{user='Ann', url='/a', timestamp=1970-01-01 00:00:01.0}",
                "EventReview{user='Bob', url='/b', timestamp=1970-01-01 00:00:01.23}")
    assert sorted(r.value for r in files.collect()) == [ann, ann, bob]
    assert sorted(map(tuple, jobs.read_click_log_etl(spark, f"{work}/out").collect())) == [(0, ann), (2, bob), (3, ann)]


def test_upsert_log_reads_from_snapshots(spark, work):
    from clickflow.streaming.batches import UpsertLog

    log = UpsertLog(f"{work}/u", ["k"], snapshot_every=2)
    # Five batches of changed rows: "b" last changes in batch 1, the null key in batch 3.
    batches = [[("a", 1), ("b", 1)], [("a", 2), ("b", 5)], [("a", 3)], [(None, 7)], [("a", 4)]]
    for batch_id, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, "k string, n long"), batch_id)
    assert sorted(log.snapshots.commits(spark)) == [1, 3]
    got = sorted(log.read(spark).collect(), key=lambda r: repr(r["k"]))
    assert [(r["k"], r["n"]) for r in got] == [("a", 4), ("b", 5), (None, 7)]


def test_many_commits_are_joined_not_inlined(spark, work, monkeypatch):
    from clickflow.streaming import batches

    table = BatchTable(f"{work}/t")
    for batch_id in range(4):
        table.write(spark.createDataFrame([(batch_id,)], "x long"), batch_id)
    monkeypatch.setattr(batches, "INLINE_COMMIT_LIMIT", 2)
    assert sorted(r["x"] for r in table.read(spark).collect()) == [0, 1, 2, 3]
    monkeypatch.setattr(batches, "BROADCAST_COMMIT_LIMIT", 2)
    assert sorted(r["x"] for r in table.read(spark).collect()) == [0, 1, 2, 3]
