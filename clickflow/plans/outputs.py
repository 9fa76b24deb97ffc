"""Batch jobs that deliver clicks to other systems, and user-function jobs.

Targets are chosen from session settings: ``spark.clickflow.jdbc.url`` names the
clicks database and ``spark.clickflow.kafka.servers`` the Kafka brokers.  When
a setting is absent the job keeps the rows in a new folder under the work
folder, in the same shape, and returns them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.render import event_review_text
from clickflow.operators import udf
from clickflow.plans.clicks import ECHO, TALKER
from clickflow.session import fresh_dir
from clickflow.sources.jdbc import RelationalTarget
from clickflow.sources.kafka import TopicSink, header, to_records
from clickflow.sources.tables import click_events

KAFKA_SERVERS_KEY = "spark.clickflow.kafka.servers"
EVENTS_TOPIC = "events"


def click_db_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append ``user, url`` of every click to the ``clicks`` table; return its rows."""
    target = RelationalTarget.from_session(spark, "clicks", fresh_dir(spark, "click_db_load"))
    target.append(click_events(spark, tables_dir).select("user", "url"))
    return target.read(spark)


def click_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every click as EventReview text, one keyless message each.

    Each message carries the click's ``seq`` as a header.  Returns
    ``seq, value`` of the published messages (read back when they were kept
    in a folder; the rendered rows when they went to a broker).
    """
    clicks = click_events(spark, tables_dir)
    rendered = clicks.select("seq", event_review_text().alias("value"))
    records = to_records(rendered, "value", {"seq": F.col("seq")})
    servers = spark.conf.get(KAFKA_SERVERS_KEY, None)
    if servers:
        TopicSink(EVENTS_TOPIC, bootstrap_servers=servers).publish(records)
        return rendered
    sink = TopicSink(EVENTS_TOPIC, folder=fresh_dir(spark, "click_topic_publish"))
    sink.publish(records)
    published = sink.folder.read(spark)
    return published.select(header("seq").cast("bigint").alias("seq"),
                            F.col("value").cast("string").alias("value"))


def keyed_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each user's (user, 1) pairs in arrival order with a summing function.

    Emits ``seq, user, clicks`` after every click: the running click count,
    computed by the general keyed fold with a user-supplied function.  A sum
    is associative, so a hot user's clicks are folded in parallel pieces.
    """
    pairs = click_events(spark, tables_dir).select("seq", "user", F.lit(1).cast("bigint")
                                                   .alias("one"))
    folded = udf.keyed_reduce(pairs, "user", "seq", lambda acc, row: (acc[0] + row[0],),
                              ["one"], "clicks long", associative=True)
    return folded.select("seq", "user", "clicks")


def _emit_messages(row: dict, context: int):
    """Per-row process function: the conditional messages of one click."""
    user, url = row["user"], row["url"]
    record = row["record"]
    out = []
    if user == TALKER:
        out.append(f"{user} clicks {'null' if url is None else url}")
    elif user == ECHO:
        out += [user, user]
    out.append(record)
    return [(row["seq"], pos, value, context) for pos, value in enumerate(out)]


def process_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a per-row Python function with a per-task setup hook.

    The function emits, per click, the talker and echo messages and the
    record text; the setup hook hands it the index of its task, which it
    attaches to every row.  Output: ``seq, pos, value, task``.
    """
    clicks = click_events(spark, tables_dir).select(
        "seq", "user", "url", event_review_text().alias("record"))
    return udf.process_rows(clicks, _emit_messages, "seq long, pos int, value string, task int",
                            setup=lambda task_index: task_index)


# Expected results in DuckDB SQL.
CLICK_DB_LOAD_SQL = 'SELECT "user", url FROM click_events'
CLICK_TOPIC_PUBLISH_SQL = """
SELECT seq, 'EventReview{user=''' || coalesce("user", 'null') || ''', url=''' || coalesce(url, 'null') ||
       ''', timestamp=' || regexp_replace(strftime(make_timestamp("timestamp" * 1000),
       '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS value
FROM click_events
"""
