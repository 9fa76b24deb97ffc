"""Batch jobs on how visitors use the site, over the click table (``click_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import visits
from clickflow.sources.tables import click_events


def user_click_sessions(spark: SparkSession, tables_dir: str, gap: int = visits.GAP_MS) -> DataFrame:
    """Each user's clicks split into sessions at pauses of more than ``gap`` ms."""
    return visits.user_click_sessions(click_events(spark, tables_dir), gap)


def page_transitions(spark: SparkSession, tables_dir: str, gap: int = visits.GAP_MS) -> DataFrame:
    """How often users go from one page straight to another."""
    return visits.page_transitions(click_events(spark, tables_dir), gap)


def daily_visitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct visitors per day and page, per day, and in all."""
    return visits.daily_visitor_report(click_events(spark, tables_dir))


# Expected results in DuckDB SQL.
USER_CLICK_SESSIONS_SQL = """
WITH c AS (SELECT "user", "timestamp" AS t,
                  "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") > 1800000 AS opens
           FROM click_events),
s AS (SELECT "user", t, count(*) FILTER (WHERE opens) OVER (PARTITION BY "user" ORDER BY t) AS n FROM c)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS clicks FROM s GROUP BY "user", n
"""
PAGE_TRANSITIONS_SQL = """
WITH d AS (SELECT "user", url, "timestamp" AS t, min(seq) AS seq FROM click_events
           WHERE "user" IS NOT NULL GROUP BY ALL),
p AS (SELECT "user", t, seq, string_split(url, '?')[1] AS page FROM d),
n AS (SELECT page AS from_page, lead(page) OVER w AS to_page, lead(t) OVER w - t AS pause
      FROM p WINDOW w AS (PARTITION BY "user" ORDER BY t, seq))
SELECT from_page, to_page, count(*) AS transitions FROM n WHERE pause <= 1800000 GROUP BY ALL
"""
DAILY_VISITOR_REPORT_SQL = """
WITH c AS (SELECT "timestamp" - (("timestamp" % 86400000) + 86400000) % 86400000 AS day_start,
                  string_split(url, '?')[1] AS page, "user" FROM click_events)
SELECT 'page' AS level, day_start, page, count(*) AS clicks, count(DISTINCT "user") AS visitors FROM c GROUP BY day_start, page
UNION ALL SELECT 'day', day_start, NULL, count(*), count(DISTINCT "user") FROM c GROUP BY day_start
UNION ALL SELECT 'all', NULL, NULL, count(*), count(DISTINCT "user") FROM c
"""
