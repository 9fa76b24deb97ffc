"""Kafka topics as sources and sinks of click messages.

Transport and payload are kept apart.  :func:`read_topic` and the writers only
move records through Spark's Kafka connector; :func:`decode_messages` and
:func:`to_records` turn records into rows and rows into records, and work on
any DataFrame in Kafka's record shape.  :class:`TopicFolder` keeps records of
that shape in a folder of Parquet files, for places without a broker (tests,
replays, offline backfills).

Record shape (as the connector reads it): ``key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp,
timestampType int``; writers take ``value`` and optionally ``key`` and
``headers array<struct<key string, value binary>>``.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.parse import decode_utf8
from clickflow.streaming.batches import BatchTable


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream.

    With no saved position the query starts at ``starting_offsets`` (the latest
    offsets by default); afterwards the query checkpoint holds the offsets,
    so a restart resumes where the last committed batch ended.
    ``max_offsets_per_trigger`` bounds the records of one micro-batch, and
    with it the largest per-key group a batch can hold.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def decode_messages(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, value``: message values as UTF-8 text.

    Invalid byte sequences become U+FFFD; a tombstone (null value) stays null.
    Keys are not read.
    """
    return records.select("partition", "offset", "timestamp",
                          decode_utf8("value").alias("value"))


def header(name: str, headers: str = "headers") -> Column:
    """The text of the first header called ``name`` (null when absent)."""
    matching = F.filter(F.col(headers), lambda h: h["key"] == F.lit(name))
    return F.get(matching, 0)["value"].cast("string")


def to_records(df: DataFrame, value: Column | str = "value",
               headers: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows to keyless records: ``value`` as UTF-8 bytes plus optional headers."""
    value = F.col(value) if isinstance(value, str) else value
    cols = [F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value")]
    if headers:
        cols.append(F.array(*[
            F.struct(F.lit(k).alias("key"), F.encode(v.cast("string"), "UTF-8").alias("value"))
            for k, v in headers.items()]).alias("headers"))
    return df.select(*cols)


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish records (batch); delivery is at least once."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def write_topic_stream(records: DataFrame, bootstrap_servers: str, topic: str,
                       checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Publish a stream of records continuously; delivery is at least once."""
    writer = (records.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


class TopicFolder:
    """A topic kept as Kafka-shaped records in a folder of Parquet files.

    Written one batch at a time (a replayed batch is not written twice).
    """

    def __init__(self, path: str, topic: str):
        self.table = BatchTable(path)
        self.topic = topic

    def write(self, records: DataFrame, batch_id: int = 0) -> None:
        self.table.write(records.withColumn("topic", F.lit(self.topic)), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


class TopicSink:
    """Where published records go: a broker when one is named, else a folder."""

    def __init__(self, topic: str, bootstrap_servers: str | None = None,
                 folder: str | None = None):
        if not bootstrap_servers and not folder:
            raise ValueError("name a broker or a folder for the topic")
        self.topic = topic
        self.bootstrap_servers = bootstrap_servers
        self.folder = TopicFolder(folder, topic) if folder else None

    def publish(self, records: DataFrame, batch_id: int = 0) -> None:
        if self.bootstrap_servers:
            write_topic(records, self.bootstrap_servers, self.topic)
        else:
            self.folder.write(records, batch_id)
