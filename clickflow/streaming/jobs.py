"""Continuous jobs: each ``start_*`` function starts one checkpointed query.

Every job takes a streaming DataFrame, an output location and a checkpoint
folder, and returns the running :class:`StreamingQuery`.  ``trigger`` is passed
to ``DataStreamWriter.trigger``: ``{"availableNow": True}`` (the default)
consumes what is there and stops, ``{"processingTime": "1 minute"}`` keeps
running.  Restarting with the same checkpoint resumes after the last
committed micro-batch, so no input is lost or processed twice.

Three kinds of output are used:

* append-mode file sinks for stateless per-record results and closed windows
  (exactly once by the sink's own commit log);
* ``foreachBatch`` with batch-id keyed writes (:mod:`clickflow.streaming.batches`)
  where values are carried between batches or a table is upserted;
* external targets (Kafka, JDBC) behind small sink objects.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.parse import decode_utf8, parse_click_line
from clickflow.functions.render import event_review_text
from clickflow.functions.time import watermark_from_max
from clickflow.operators import event_time, transforms, udf
from clickflow.operators.prefix import count_rows, max_of, min_of
from clickflow.operators.prefix import running as prefix_running
from clickflow.operators.prefix import totals as prefix_totals
from clickflow.operators.clicklog import number_lines
from clickflow.operators.running import best_record
from clickflow.operators.wordcount import batch_word_count
from clickflow.sources.jdbc import RelationalTarget
from clickflow.sources.kafka import TopicSink, decode_messages, to_records
from clickflow.streaming.batches import BatchTable, UpsertLog

AVAILABLE_NOW = {"availableNow": True}


def _file_sink(df: DataFrame, output_dir: str, checkpoint: str, trigger: Mapping | None,
               mode: str = "append") -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode(mode)
            .option("path", output_dir).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def _each_batch(df: DataFrame, fn, checkpoint: str, trigger: Mapping | None,
                mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(fn)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Per-record running values.
#
# Each micro-batch runs the same bucketed scan as the table forms, started
# from per-key totals carried over from earlier batches.  The totals are a keyed
# table under ``<output_dir>/_state``: a batch reads those of its own keys as
# earlier batches left them, writes its rows, then commits new totals for these
# keys alone.  A replayed batch therefore recomputes the same rows from the same
# totals, and one already committed is skipped.  Rows of one key in one batch
# are spread over buckets exactly as in the table form, so a hot key never
# lands in one task.

def start_running(stream: DataFrame, keys: list[str], order: list[str], specs: list,
                  project, output_dir: str, checkpoint: str, *, exclusive: bool = False,
                  trigger: Mapping | None = None) -> StreamingQuery:
    """Run ``prefix.running`` over a stream, one output row per input row.

    ``project`` turns the scan's output (input columns plus one column per
    spec) into the rows to write.
    """
    out = BatchTable(output_dir)
    state = UpsertLog(f"{output_dir}/_state", keys)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.committed(spark, batch_id):
            return
        # Read several times (carried keys, bucket plan, scan, totals): keep it after the first.
        batch = batch.persist()
        try:
            carried = state.before(batch, batch_id)
            if carried is not None:
                carried = carried.persist()
            scanned = prefix_running(batch, keys, order, specs, exclusive=exclusive,
                                     initial=carried)
            out.write(project(scanned), batch_id)
            state.write(prefix_totals(batch, keys, specs, carried), batch_id)
            if carried is not None:
                carried.unpersist()
        finally:
            batch.unpersist()

    return _each_batch(stream, per_batch, checkpoint, trigger)


def read_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed rows of a per-record stream job."""
    return BatchTable(output_dir).read(spark)


def start_running_clicks(clicks: DataFrame, output_dir: str, checkpoint: str,
                         trigger: Mapping | None = None) -> StreamingQuery:
    """``seq, user, clicks`` per arriving click."""
    return start_running(clicks.select("seq", "user"), ["user"], ["seq"],
                         [count_rows("clicks")], lambda d: d.select("seq", "user", "clicks"),
                         output_dir, checkpoint, trigger=trigger)


def start_running_max(clicks: DataFrame, output_dir: str, checkpoint: str,
                      trigger: Mapping | None = None) -> StreamingQuery:
    """``seq, user, url, timestamp`` per arriving click."""
    specs = [min_of("first", lambda: F.struct(F.col("seq").alias("seq"),
                                              F.col("url").alias("url"))),
             max_of("max_ts", lambda: F.col("timestamp"))]
    return start_running(
        clicks.select("seq", "user", "url", "timestamp"), ["user"], ["seq"], specs,
        lambda d: d.select("seq", "user", F.col("first.url").alias("url"),
                           F.col("max_ts").alias("timestamp")),
        output_dir, checkpoint, trigger=trigger)


def start_running_max_by(clicks: DataFrame, output_dir: str, checkpoint: str,
                         trigger: Mapping | None = None) -> StreamingQuery:
    """``seq, best_seq, user, url, timestamp`` per arriving click."""
    return start_running(
        clicks.select("seq", "user", "url", "timestamp"), ["user"], ["seq"],
        [max_of("best", best_record)],
        lambda d: d.select("seq", F.col("best.seq").alias("best_seq"), "user",
                           F.col("best.url").alias("url"),
                           F.col("best.timestamp").alias("timestamp")),
        output_dir, checkpoint, trigger=trigger)


def start_running_word_count(lines: DataFrame, output_dir: str, checkpoint: str,
                             trigger: Mapping | None = None) -> StreamingQuery:
    """``line_id, pos, word, count`` per arriving token."""
    tokens = transforms.tokenize(lines).select("line_id", "pos", "word")
    return start_running(tokens, ["word"], ["line_id", "pos"], [count_rows("count")],
                         lambda d: d.select("line_id", "pos", "word", "count"),
                         output_dir, checkpoint, trigger=trigger)


def start_watermark_audit(clicks: DataFrame, output_dir: str, checkpoint: str,
                          trigger: Mapping | None = None) -> StreamingQuery:
    """``seq, timestamp, watermark`` per arriving click.

    The watermark is computed from the data, carrying the largest event time
    seen from batch to batch, so it does not depend on batch boundaries.
    """
    return start_running(
        clicks.select("seq", "timestamp"), [], ["seq"],
        [max_of("seen", lambda: F.col("timestamp"))],
        lambda d: d.select("seq", "timestamp", watermark_from_max(F.col("seen"))
                           .alias("watermark")),
        output_dir, checkpoint, exclusive=True, trigger=trigger)


def start_most_active_user(clicks: DataFrame, output_dir: str, checkpoint: str,
                           trigger: Mapping | None = None) -> StreamingQuery:
    """``seq, user, clicks``: the leader after every arriving click.

    Two carried tables: per-user click counts, and the one-row leader.  Each
    batch counts its clicks per user from the carried counts, then takes the
    global running maximum of (clicks, seq, user) from the carried leader.
    """
    out = BatchTable(output_dir)
    counts_state = UpsertLog(f"{output_dir}/_counts", ["user"])
    leader_state = UpsertLog(f"{output_dir}/_leader", [])
    count = [count_rows("clicks")]
    lead = [max_of("leader", lambda: F.struct(F.col("clicks").alias("clicks"),
                                              F.col("seq").alias("seq"),
                                              F.col("user").alias("user")))]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if leader_state.committed(spark, batch_id):
            return
        batch = batch.persist()
        counts = counts_state.before(batch, batch_id)
        leader = leader_state.before(batch, batch_id)
        counted = prefix_running(batch, ["user"], ["seq"], count, initial=counts).persist()
        try:
            leaders = prefix_running(counted, [], ["seq"], lead, initial=leader)
            out.write(leaders.select("seq", F.col("leader.user").alias("user"),
                                     F.col("leader.clicks").alias("clicks")), batch_id)
            counts_state.write(prefix_totals(batch, ["user"], count, counts), batch_id)
            leader_state.write(prefix_totals(counted, [], lead, leader), batch_id)
        finally:
            counted.unpersist()
            batch.unpersist()

    return _each_batch(clicks.select("seq", "user"), per_batch, checkpoint, trigger)


# Keyed tables kept current (update-mode aggregates upserted per batch).

def start_clicks_per_user(clicks: DataFrame, output_dir: str, checkpoint: str,
                          trigger: Mapping | None = None) -> StreamingQuery:
    """Upsert ``user, clicks`` for every user whose count changed."""
    table = UpsertLog(output_dir, ["user"])
    counts = clicks.groupBy("user").agg(F.count(F.lit(1)).alias("clicks"))
    return _each_batch(counts, lambda df, bid: table.write(df, bid), checkpoint, trigger,
                       mode="update")


def read_upserted(spark: SparkSession, output_dir: str, keys: list[str]) -> DataFrame:
    """The current rows of a table written by an upserting job."""
    return UpsertLog(output_dir, keys).read(spark)


def start_continuous_word_count(lines: DataFrame, output_dir: str, checkpoint: str,
                                trigger: Mapping | None = None) -> StreamingQuery:
    """Upsert ``word, count`` for every word seen in a batch; counts never reset."""
    table = UpsertLog(output_dir, ["word"])
    counts = batch_word_count(lines)
    return _each_batch(counts, lambda df, bid: table.write(df, bid), checkpoint, trigger,
                       mode="update")


def start_current_top_user(clicks: DataFrame, output_dir: str, checkpoint: str,
                           trigger: Mapping | None = None) -> StreamingQuery:
    """Replace the one-row ``user, clicks`` leader after every micro-batch.

    The state store keeps (count, last seq) per user; each batch sees only the
    users that changed.  Counts only grow, so the new leader is the larger of
    the previous leader and the best changed user.
    """
    table = BatchTable(output_dir)

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if table.committed(spark, batch_id):
            return
        best = changed.agg(F.max(F.struct("clicks", "last_seq", "user")).alias("b"))
        prev = table.latest_before(spark, batch_id)
        if prev is not None:
            prev_best = prev.select(F.struct("clicks", "last_seq", "user").alias("b"))
            best = best.unionByName(prev_best).agg(F.max("b").alias("b"))
        row = best.where(F.col("b").isNotNull()).select("b.user", "b.clicks", "b.last_seq")
        table.write(row, batch_id)

    activity = clicks.groupBy("user").agg(F.count(F.lit(1)).alias("clicks"),
                                          F.max("seq").alias("last_seq"))
    return _each_batch(activity, per_batch, checkpoint, trigger, mode="update")


def read_current_top_user(spark: SparkSession, output_dir: str) -> DataFrame:
    """The leader row written by the latest committed batch."""
    return BatchTable(output_dir).latest(spark).select("user", "clicks")


# Windows closed by the watermark.

def start_url_view_count(clicks: DataFrame, output_dir: str, checkpoint: str,
                         size: str = "1 hour", delay: str = "5 days",
                         trigger: Mapping | None = None) -> StreamingQuery:
    """``url, count, window_start, window_end`` per closed event-time window.

    A window is written once the event-time watermark (largest event time
    minus ``delay``) passes its end.  Clicks come up to three days late, and a
    client's clock may run two days ahead, so the default delay loses none.
    """
    timed = event_time.with_event_time(clicks, delay=delay)
    counts = timed.groupBy("url", F.window("event_time", size)).agg(
        F.count(F.lit(1)).alias("count"))
    rows = counts.select("url", "count",
                         F.unix_millis(F.col("window.start")).alias("window_start"),
                         F.unix_millis(F.col("window.end")).alias("window_end"))
    return _file_sink(rows, output_dir, checkpoint, trigger)


# Loads and ETL to external systems.

def start_click_db_load(clicks: DataFrame, target: RelationalTarget, checkpoint: str,
                        trigger: Mapping | None = None) -> StreamingQuery:
    """Append ``user, url`` of every click to the target table, each batch once."""
    return _each_batch(clicks.select("user", "url"),
                       lambda df, bid: target.append_batch(df, bid, checkpoint), checkpoint, trigger)


def start_kafka_click_read(records: DataFrame, output_dir: str, checkpoint: str,
                           trigger: Mapping | None = None) -> StreamingQuery:
    """``partition, offset, timestamp, value`` of every message, as text."""
    return _file_sink(decode_messages(records), output_dir, checkpoint, trigger)


def _parse_records(batch: DataFrame) -> DataFrame:
    """The value of every message as it came, and its parse."""
    text = batch.select("partition", "offset", "value", decode_utf8("value").alias("raw"))
    return text.select("partition", "offset", "value", parse_click_line("raw").alias("p"))


def start_kafka_click_etl(records: DataFrame, sink: TopicSink, quarantine_dir: str,
                          checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Parse click messages and publish each valid one as EventReview text.

    Published records carry their source partition and offset as headers.
    Malformed messages go to ``quarantine_dir`` with partition, offset and raw
    bytes.  Both writes are keyed by batch id.
    """
    quarantine = BatchTable(quarantine_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_records(batch).persist()
        try:
            good = parsed.where(F.col("p.ok"))
            rendered = good.select(
                "partition", "offset",
                event_review_text("p.user", "p.url", "p.timestamp").alias("value"))
            sink.publish(to_records(rendered, "value", {
                "source_partition": F.col("partition"), "source_offset": F.col("offset")}),
                batch_id)
            quarantine.write(parsed.where(~F.col("p.ok")).select(
                "partition", "offset", "value"), batch_id)
        finally:
            parsed.unpersist()

    return _each_batch(records, per_batch, checkpoint, trigger)


def start_topic_click_db_load(records: DataFrame, target: RelationalTarget, quarantine_dir: str,
                              checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Parse click messages and append ``user, url`` of the valid ones to a table."""
    quarantine = BatchTable(quarantine_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = _parse_records(batch).persist()
        try:
            target.append_batch(parsed.where(F.col("p.ok")).select("p.user", "p.url"), batch_id,
                                checkpoint)
            quarantine.write(parsed.where(~F.col("p.ok")).select(
                "partition", "offset", "value"), batch_id)
        finally:
            parsed.unpersist()

    return _each_batch(records, per_batch, checkpoint, trigger)


def start_click_log_etl(lines: DataFrame, output_dir: str, quarantine_dir: str, checkpoint: str,
                        sep: str = " ", trigger: Mapping | None = None) -> StreamingQuery:
    """Parse new click-log lines; write valid ones as EventReview text.

    ``<output_dir>/text`` gets plain text files with a rendered line for each
    click, and ``<output_dir>/table`` the same lines with their ``line_id``.
    Malformed lines go to ``quarantine_dir``.
    """
    table, text = BatchTable(f"{output_dir}/table"), BatchTable(f"{output_dir}/text", fmt="text")
    quarantine = BatchTable(quarantine_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("line_id", "path", "value",
                              parse_click_line("value", sep).alias("p")).persist()
        try:
            rendered = parsed.where(F.col("p.ok")).select(
                "line_id", event_review_text("p.user", "p.url", "p.timestamp").alias("value"))
            table.write(rendered, batch_id)
            text.write(rendered.select("value"), batch_id)
            quarantine.write(parsed.where(~F.col("p.ok")).select("line_id", "path", "value"),
                             batch_id)
        finally:
            parsed.unpersist()

    return _each_batch(lines, per_batch, checkpoint, trigger)


def read_click_log_etl(spark: SparkSession, output_dir: str) -> DataFrame:
    """``line_id, value`` of the committed batches of :func:`start_click_log_etl`."""
    return BatchTable(f"{output_dir}/table").read(spark)


def start_click_log_folder(lines: DataFrame, output_dir: str, quarantine_dir: str, checkpoint: str,
                           sep: str = " ", trigger: Mapping | None = None) -> StreamingQuery:
    """``path, line_no, user, url, timestamp`` of every click in new log files.

    ``lines`` comes from :func:`clickflow.sources.text.log_stream`.  A file is
    numbered as a whole in the batch that picks it up, however many tasks read
    it.  Malformed lines go to ``quarantine_dir`` with path, number and raw text.
    """
    clicks, quarantine = BatchTable(output_dir), BatchTable(quarantine_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = number_lines(batch).select(
            "path", "line_no", "value", parse_click_line("value", sep).alias("p")).persist()
        try:
            clicks.write(parsed.where(F.col("p.ok")).select(
                "path", "line_no", "p.user", "p.url", "p.timestamp"), batch_id)
            quarantine.write(parsed.where(~F.col("p.ok")).select("path", "line_no", "value"), batch_id)
        finally:
            parsed.unpersist()

    return _each_batch(lines, per_batch, checkpoint, trigger)


def start_click_dedup(clicks: DataFrame, output_dir: str, checkpoint: str,
                      trigger: Mapping | None = None) -> StreamingQuery:
    """``seq, user, url, timestamp`` of every click's first delivery.

    Spark's state store keeps each click for good, with the times of the first
    and the latest micro-batch that brought it: they are equal only in the batch
    where the click is new.  Of several deliveries in that batch, the one with the
    smallest ``seq`` passes.  Nulls equal each other, and text compares exactly.
    """
    passed = BatchTable(output_dir)
    seen = (clicks.withColumn("batch_time", F.current_timestamp()).groupBy("user", "url", "timestamp")
            .agg(F.min("seq").alias("seq"), F.min("batch_time").alias("first"), F.max("batch_time").alias("latest")))
    new = seen.where(F.col("first") == F.col("latest")).select("seq", "user", "url", "timestamp")
    return _each_batch(new, lambda df, bid: passed.write(df, bid), checkpoint, trigger, mode="update")


def start_keyed_reduce(rows: DataFrame, key: str, order: str, fold: Callable[[tuple, tuple], tuple],
                       values: Sequence[str], value_schema: str, output_dir: str, checkpoint: str, *,
                       associative: bool = False, trigger: Mapping | None = None,
                       **options) -> StreamingQuery:
    """``key, order`` and the folded values after every arriving row.

    The streaming form of :func:`clickflow.operators.udf.keyed_reduce`, which takes
    ``fold`` and ``options``.  Each micro-batch folds its rows behind the last result
    of their keys, which stands in as a first row without an ``order`` value; rows
    themselves need one, and must arrive in order.  No task gathers a key's rows: they
    are walked in sorted order, and with ``associative`` a hot key is spread over tasks.
    """
    out, last = BatchTable(output_dir), UpsertLog(f"{output_dir}/_last", [key])
    names = [f.name for f in T._parse_datatype_string(value_schema).fields]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if last.committed(batch.sparkSession, batch_id):
            return
        batch = batch.persist()
        try:
            carried, arrived = last.before(batch, batch_id), batch
            if carried is not None:
                first = carried.select(key, F.lit(None).cast(batch.schema[order].dataType).alias(order),
                                       *[F.col(n).alias(v) for n, v in zip(names, values)])
                arrived = first.unionByName(batch)
            folded = udf.keyed_reduce(arrived, key, order, fold, values, value_schema, associative=associative, **options)
            out.write(folded.where(F.col(order).isNotNull()), batch_id)
            stored = out.latest_before(batch.sparkSession, batch_id + 1)
            results = stored.groupBy(key).agg(F.max_by(F.struct(*names), F.col(order)).alias("last"))
            last.write(results.select(key, "last.*"), batch_id)
        finally:
            batch.unpersist()

    return _each_batch(rows.select(key, order, *values), per_batch, checkpoint, trigger)
