"""Stream jobs on stored tables, read as bounded streams, and on the clicks topic.

The table's files are consumed as a stream with ``availableNow``: the query
reads what is there, checkpoints its position and stops.  Outputs and
checkpoints go to new folders under the session's work folder; each job
returns its output read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.session import fresh_dir, work_dir
from clickflow.sources.kafka import TopicSink, read_topic
from clickflow.streaming import jobs
from clickflow.streaming.sources import table_stream

BROKER_KEY = "spark.clickflow.kafka.servers"


def bounded_stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts, reading ``text_lines`` as a stream that ends when consumed."""
    base = fresh_dir(spark, "bounded_stream_word_count")
    lines = table_stream(spark, tables_dir, "text_lines")
    jobs.run_to_end(jobs.start_running_word_count(lines, f"{base}/out", f"{base}/checkpoint"))
    return jobs.read_rows(spark, f"{base}/out")


def topic_records(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, str]:
    """Messages of the clicks topic as a stream, and the folder for the output and position of job ``name``.

    Where ``spark.clickflow.kafka.servers`` names a broker, the topic is read there: from the
    latest offsets when the folder holds no position, else from where the last run stopped.
    Without a broker the Kafka-shaped ``click_topic`` table is read from its start.
    """
    servers = spark.conf.get(BROKER_KEY, None)
    if servers:
        return read_topic(spark, servers, "clicks"), f"{work_dir(spark)}/{name}"
    return table_stream(spark, tables_dir, "click_topic"), fresh_dir(spark, name)


def kafka_click_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the clicks topic as text with partition, offset and time."""
    records, base = topic_records(spark, tables_dir, "kafka_click_read")
    jobs.run_to_end(jobs.start_kafka_click_read(records, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def start_topic_etl(records: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse the clicks topic's messages and publish them to topic ``events``, at the same broker if one is named."""
    servers = records.sparkSession.conf.get(BROKER_KEY, None)
    sink = TopicSink("events", servers, folder=None if servers else f"{base}/events")
    return jobs.start_kafka_click_etl(records, sink, f"{base}/quarantine", f"{base}/checkpoint", trigger=trigger)


def later_click(last: tuple, click: tuple) -> tuple:
    """Add up ``clicks`` and keep ``url, timestamp`` of the latest click; the later record wins ties."""
    return (last[0] + click[0], *(last[1:] if last[2] > click[2] else click[1:]))


def start_latest_click(clicks: DataFrame, output_dir: str, checkpoint: str, trigger: dict | None = None,
                       **options) -> StreamingQuery:
    """``seq, user, clicks, url, timestamp``: each user's number of clicks and latest click, after every click."""
    counted = clicks.withColumn("clicks", F.lit(1).cast("bigint"))
    return jobs.start_keyed_reduce(counted, "user", "seq", later_click, ["clicks", "url", "timestamp"],
                                   "clicks bigint, url string, timestamp bigint", output_dir, checkpoint,
                                   associative=True, trigger=trigger, **options)
