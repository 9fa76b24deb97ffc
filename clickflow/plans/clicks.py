"""Batch jobs over the parsed click table (``click_events``).

Every job takes a session and the folder holding the tables, reads
``click_events.parquet`` and returns a DataFrame.  The ``*_SQL`` constants state
the same results in DuckDB SQL over the tables registered as views; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.render import event_review_text, event_text
from clickflow.operators import distribution, event_time, running, transforms, windows
from clickflow.sources.tables import click_events

# The user that the filters keep or drop, and the users that the conditional
# emitter talks about or echoes: the three hottest senders of the click table.
FILTER_NAME = "Velka"
TALKER = "Velka"
ECHO = "Tamsor"
KEY_PARTITIONS = 8


def project_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click mapped to its user name, duplicates kept."""
    return transforms.project_user(click_events(spark, tables_dir))


def pair_with_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click mapped to (user, 1), the input of a keyed sum."""
    return transforms.pair_with_one(click_events(spark, tables_dir))


def filter_user(spark: SparkSession, tables_dir: str, name: str = FILTER_NAME) -> DataFrame:
    """The clicks of one user, matched exactly."""
    return transforms.filter_user(click_events(spark, tables_dir), name)


def exclude_user(spark: SparkSession, tables_dir: str, name: str = FILTER_NAME) -> DataFrame:
    """The clicks of every known user except one."""
    return transforms.exclude_user(click_events(spark, tables_dir), name)


def flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click as three strings: user, url, timestamp."""
    return transforms.flatten_fields(click_events(spark, tables_dir))


def conditional_emit(spark: SparkSession, tables_dir: str, talker: str = TALKER,
                     echo: str = ECHO) -> DataFrame:
    """Per click: a message for the talker, the name twice for the echo, then the record."""
    return transforms.conditional_emit(click_events(spark, tables_dir), talker, echo)


def render_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click as compact Event text."""
    return click_events(spark, tables_dir).select("seq", event_text().alias("value"))


def render_event_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click as spaced EventReview text."""
    return click_events(spark, tables_dir).select("seq", event_review_text().alias("value"))


def attach_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks with their event time and a zero-delay watermark declared."""
    return event_time.with_event_time(click_events(spark, tables_dir))


def watermark_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click's event time and the watermark in force when it arrived."""
    return event_time.watermark_audit(click_events(spark, tables_dir))


def late_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: clicks, clicks behind the watermark, and the largest lag."""
    return event_time.late_clicks(click_events(spark, tables_dir))


def click_process_trace(spark: SparkSession, tables_dir: str, talker: str = TALKER,
                        echo: str = ECHO) -> DataFrame:
    """Event time, conditional messages, watermark and task index per click.

    The watermark comes from the bucketed scan; ``task`` is the partition that
    emitted the row.
    """
    clicks = click_events(spark, tables_dir)
    marked = event_time.with_watermark(clicks)
    msgs = marked.select("seq", "timestamp", "watermark",
                         F.posexplode(transforms.conditional_messages(talker, echo))
                         .alias("pos", "value"))
    return msgs.select("seq", F.col("pos").cast("int").alias("pos"), "value", "timestamp",
                       "watermark", F.spark_partition_id().alias("task"))


def running_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every click, the user's number of clicks so far."""
    return running.running_clicks(click_events(spark, tables_dir))


def running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every click, the user's largest timestamp so far with the first url."""
    return running.running_max(click_events(spark, tables_dir))


def running_max_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every click, the user's record with the largest timestamp so far."""
    return running.running_max_by(click_events(spark, tables_dir))


def most_active_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every click, the user with the most clicks so far."""
    return running.most_active_user(click_events(spark, tables_dir))


def running_clicks_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total clicks per user."""
    return running.running_clicks_final(click_events(spark, tables_dir))


def running_max_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the largest timestamp and the url of the first click."""
    return running.running_max_final(click_events(spark, tables_dir))


def running_max_by_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the click with the largest timestamp (earliest on ties)."""
    return running.running_max_by_final(click_events(spark, tables_dir))


def most_active_user_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most active user; the library's flagship query."""
    return running.most_active_user_final(click_events(spark, tables_dir))


def running_max_report(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Running ``max`` and running ``maxBy`` per user as labelled text, one output.

    Both running values come from one scan of the clicks; every click then
    yields two lines, labelled ``max:`` and ``maxBy:``.  The report is stored as a
    table in ``<output_dir>/rows`` and its lines as gzipped text files in ``<output_dir>/text``
    (by default in a new work folder); the stored rows are returned.  The lines repeat
    users, pages and days so often that plain text would be most of what the job writes.
    """
    from clickflow.session import fresh_dir
    from clickflow.sources.sinks import write_table, write_text

    both = running.running_max_and_max_by(click_events(spark, tables_dir))
    lines = F.array(
        F.struct(F.lit("max:").alias("branch"),
                 event_review_text("user", "url", "timestamp").alias("text")),
        F.struct(F.lit("maxBy:").alias("branch"),
                 event_review_text("user", "best_url", "best_timestamp").alias("text")))
    per_branch = both.select("seq", F.explode(lines).alias("line"))
    report = per_branch.select(
        "seq", F.col("line.branch").alias("branch"),
        F.concat(F.col("line.branch"), F.lit("> "), F.col("line.text")).alias("value"))
    output_dir = output_dir or fresh_dir(spark, "running_max_report")
    write_table(report, f"{output_dir}/rows")
    stored = spark.read.parquet(f"{output_dir}/rows")
    write_text(stored, f"{output_dir}/text", compression="gzip")
    return stored


def url_view_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per URL in one-hour tumbling windows."""
    return windows.url_view_count(click_events(spark, tables_dir))


def url_view_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per URL in one-hour windows sliding every ten minutes."""
    return windows.url_view_count_sliding(click_events(spark, tables_dir))


def top_url_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most clicked URL(s) of every one-hour window."""
    return windows.top_url_per_window(click_events(spark, tables_dir))


def render_url_view_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour URL view counts as UrlViewCount text."""
    return windows.render_url_view_count(click_events(spark, tables_dir))


def partition_by_key(spark: SparkSession, tables_dir: str, n: int = KEY_PARTITIONS) -> DataFrame:
    """Clicks placed so that each user's clicks share one of ``n`` partitions."""
    return distribution.partition_by_key(click_events(spark, tables_dir), n, "user")


def partition_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click tagged with the partition that processed it."""
    return distribution.partition_index(click_events(spark, tables_dir).select("seq"))


# Expected results in DuckDB SQL over the tables registered as views.
# A click's time as text: UTC, milliseconds with trailing zeros removed.
_TS = ("regexp_replace(strftime(make_timestamp({0} * 1000), '%Y-%m-%d %H:%M:%S.%g'), "
       "'0{{1,2}}$', '')")
_REVIEW = ("'EventReview{{user=''' || coalesce(\"user\", 'null') || ''', url=''' || "
           "coalesce(url, 'null') || ''', timestamp=' || " + _TS + " || '}}'")
_WATERMARK = ("coalesce(max(\"timestamp\") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
              "AND 1 PRECEDING) - 1, -9223372036854775808)")

PROJECT_USER_SQL = 'SELECT seq, "user" FROM click_events'
PAIR_WITH_ONE_SQL = 'SELECT seq, "user", 1::BIGINT AS one FROM click_events'
FILTER_USER_SQL = "SELECT seq, \"user\", url, \"timestamp\" FROM click_events WHERE \"user\" = 'Velka'"
EXCLUDE_USER_SQL = "SELECT seq, \"user\", url, \"timestamp\" FROM click_events WHERE \"user\" <> 'Velka'"
FLATTEN_FIELDS_SQL = """
SELECT seq, 0 AS pos, "user" AS value FROM click_events
UNION ALL SELECT seq, 1, url FROM click_events
UNION ALL SELECT seq, 2, CAST("timestamp" AS VARCHAR) FROM click_events
"""
RENDER_EVENT_SQL = ("SELECT seq, 'Event{user=''' || coalesce(\"user\", 'null') || ''',url=''' || "
                    "coalesce(url, 'null') || ''',timestamp=' || "
                    + _TS.format('"timestamp"') + " || '}' AS value FROM click_events")
RENDER_EVENT_REVIEW_SQL = "SELECT seq, " + _REVIEW.format('"timestamp"') + " AS value FROM click_events"
CONDITIONAL_EMIT_SQL = """
WITH c AS (SELECT seq, "user", url, """ + _REVIEW.format('"timestamp"') + """ AS rec FROM click_events)
SELECT seq, 0 AS pos, "user" || ' clicks ' || coalesce(url, 'null') AS value FROM c WHERE "user" = 'Velka'
UNION ALL SELECT seq, 1, rec FROM c WHERE "user" = 'Velka'
UNION ALL SELECT seq, 0, "user" FROM c WHERE "user" = 'Tamsor'
UNION ALL SELECT seq, 1, "user" FROM c WHERE "user" = 'Tamsor'
UNION ALL SELECT seq, 2, rec FROM c WHERE "user" = 'Tamsor'
UNION ALL SELECT seq, 0, rec FROM c WHERE "user" IS NULL OR "user" NOT IN ('Velka', 'Tamsor')
"""
ATTACH_EVENT_TIME_SQL = ('SELECT seq, "user", url, "timestamp", make_timestamp("timestamp" * 1000) '
                  'AS event_time FROM click_events')
WATERMARK_AUDIT_SQL = 'SELECT seq, "timestamp", ' + _WATERMARK + ' AS watermark FROM click_events'
LATE_CLICKS_SQL = """
WITH w AS (SELECT "user", "timestamp", """ + _WATERMARK + """ AS wm FROM click_events)
SELECT "user", count(*) AS clicks,
       count(*) FILTER (WHERE "timestamp" <= wm) AS late,
       max(CASE WHEN "timestamp" <= wm THEN wm + 1 - "timestamp" END) AS max_lag
FROM w GROUP BY "user"
"""
RUNNING_CLICKS_SQL = """
SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq) AS clicks FROM click_events
"""
RUNNING_MAX_SQL = """
SELECT seq, "user",
       first_value(url) OVER (PARTITION BY "user" ORDER BY seq) AS url,
       max("timestamp") OVER (PARTITION BY "user" ORDER BY seq) AS "timestamp"
FROM click_events
"""
RUNNING_MAX_BY_SQL = """
WITH b AS (
  SELECT seq, "user", max({'t': "timestamp", 'r': -seq, 's': seq, 'u': url})
         OVER (PARTITION BY "user" ORDER BY seq) AS best
  FROM click_events)
SELECT seq, best.s AS best_seq, "user", best.u AS url, best.t AS "timestamp" FROM b
"""
MOST_ACTIVE_USER_SQL = """
WITH c AS (SELECT seq, "user", count(*) OVER (PARTITION BY "user" ORDER BY seq) AS clicks
           FROM click_events),
     l AS (SELECT seq, max({'c': clicks, 's': seq, 'u': "user"})
           OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS lead FROM c)
SELECT seq, lead.u AS "user", lead.c AS clicks FROM l
"""
RUNNING_CLICKS_FINAL_SQL = 'SELECT "user", count(*) AS clicks FROM click_events GROUP BY "user"'
RUNNING_MAX_FINAL_SQL = """
SELECT "user", min({'s': seq, 'u': url}).u AS url, max("timestamp") AS "timestamp"
FROM click_events GROUP BY "user"
"""
RUNNING_MAX_BY_FINAL_SQL = """
WITH b AS (SELECT "user", max({'t': "timestamp", 'r': -seq, 's': seq, 'u': url}) AS best
           FROM click_events GROUP BY "user")
SELECT "user", best.s AS seq, best.u AS url, best.t AS "timestamp" FROM b
"""
MOST_ACTIVE_USER_FINAL_SQL = """
SELECT "user", count(*) AS clicks FROM click_events GROUP BY "user"
ORDER BY count(*) DESC, max(seq) DESC LIMIT 1
"""
RUNNING_MAX_REPORT_SQL = """
WITH r AS (
  SELECT seq, "user",
         first_value(url) OVER (PARTITION BY "user" ORDER BY seq) AS first_url,
         max("timestamp") OVER (PARTITION BY "user" ORDER BY seq) AS max_ts,
         max({'t': "timestamp", 'r': -seq, 'u': url}) OVER (PARTITION BY "user" ORDER BY seq) AS best
  FROM click_events)
SELECT seq, 'max:' AS branch, 'max:> EventReview{user=''' || coalesce("user", 'null') || ''', url=''' ||
       coalesce(first_url, 'null') || ''', timestamp=' || """ + _TS.format("max_ts") + """ || '}' AS value FROM r
UNION ALL
SELECT seq, 'maxBy:', 'maxBy:> EventReview{user=''' || coalesce("user", 'null') || ''', url=''' ||
       coalesce(best.u, 'null') || ''', timestamp=' || """ + _TS.format("best.t") + """ || '}' FROM r
"""
_HOUR_START = '("timestamp" - ((("timestamp" % 3600000) + 3600000) % 3600000))'
URL_VIEW_COUNT_SQL = """
SELECT url, count(*) AS count, """ + _HOUR_START + """ AS window_start,
       """ + _HOUR_START + """ + 3600000 AS window_end
FROM click_events GROUP BY url, window_start
"""
URL_VIEW_COUNT_SLIDING_SQL = """
WITH p AS (SELECT url, ("timestamp" - ((("timestamp" % 600000) + 600000) % 600000)) AS pane
           FROM click_events),
     s AS (SELECT url, pane - k * 600000 AS window_start FROM p, range(6) t(k))
SELECT url, count(*) AS count, window_start, window_start + 3600000 AS window_end
FROM s GROUP BY url, window_start
"""
TOP_URL_PER_WINDOW_SQL = """
WITH c AS (SELECT url, """ + _HOUR_START + """ AS window_start, count(*) AS count
           FROM click_events WHERE url IS NOT NULL GROUP BY url, window_start)
SELECT window_start, window_start + 3600000 AS window_end, url, count FROM c
WHERE count = (SELECT max(count) FROM c c2 WHERE c2.window_start = c.window_start)
"""
RENDER_URL_VIEW_COUNT_SQL = """
WITH c AS (SELECT url, """ + _HOUR_START + """ AS window_start, count(*) AS n
           FROM click_events GROUP BY url, window_start)
SELECT url, window_start,
       'UrlViewCount{url=''' || coalesce(url, 'null') || ''', count=' || n || ', windowStart=' ||
       """ + _TS.format("window_start") + """ || ', windowEnd=' || """ + _TS.format("(window_start + 3600000)") + """ || '}' AS value
FROM c
"""
