"""Batch jobs against DuckDB SQL of their expected results, on the smallest tables."""

from __future__ import annotations

import pytest

from clickflow.plans import clicks, feeds, logs, outputs, streams, text, visits
from helpers import rows_of, rows_of_sql

CASES = {
    "project_user": (clicks.project_user, clicks.PROJECT_USER_SQL),
    "pair_with_one": (clicks.pair_with_one, clicks.PAIR_WITH_ONE_SQL),
    "filter_user": (clicks.filter_user, clicks.FILTER_USER_SQL),
    "exclude_user": (clicks.exclude_user, clicks.EXCLUDE_USER_SQL),
    "flatten_fields": (clicks.flatten_fields, clicks.FLATTEN_FIELDS_SQL),
    "conditional_emit": (clicks.conditional_emit, clicks.CONDITIONAL_EMIT_SQL),
    "render_event": (clicks.render_event, clicks.RENDER_EVENT_SQL),
    "render_event_review": (clicks.render_event_review, clicks.RENDER_EVENT_REVIEW_SQL),
    "attach_event_time": (clicks.attach_event_time, clicks.ATTACH_EVENT_TIME_SQL),
    "watermark_audit": (clicks.watermark_audit, clicks.WATERMARK_AUDIT_SQL),
    "late_clicks": (clicks.late_clicks, clicks.LATE_CLICKS_SQL),
    "running_clicks": (clicks.running_clicks, clicks.RUNNING_CLICKS_SQL),
    "running_max": (clicks.running_max, clicks.RUNNING_MAX_SQL),
    "running_max_by": (clicks.running_max_by, clicks.RUNNING_MAX_BY_SQL),
    "most_active_user": (clicks.most_active_user, clicks.MOST_ACTIVE_USER_SQL),
    "running_clicks_final": (clicks.running_clicks_final, clicks.RUNNING_CLICKS_FINAL_SQL),
    "running_max_final": (clicks.running_max_final, clicks.RUNNING_MAX_FINAL_SQL),
    "running_max_by_final": (clicks.running_max_by_final, clicks.RUNNING_MAX_BY_FINAL_SQL),
    "most_active_user_final": (clicks.most_active_user_final, clicks.MOST_ACTIVE_USER_FINAL_SQL),
    "running_max_report": (clicks.running_max_report, clicks.RUNNING_MAX_REPORT_SQL),
    "url_view_count": (clicks.url_view_count, clicks.URL_VIEW_COUNT_SQL),
    "url_view_count_sliding": (clicks.url_view_count_sliding, clicks.URL_VIEW_COUNT_SLIDING_SQL),
    "top_url_per_window": (clicks.top_url_per_window, clicks.TOP_URL_PER_WINDOW_SQL),
    "render_url_view_count": (clicks.render_url_view_count, clicks.RENDER_URL_VIEW_COUNT_SQL),
    "tokenize": (text.tokenize, text.TOKENIZE_SQL),
    "batch_word_count": (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    "bounded_stream_word_count": (streams.bounded_stream_word_count,
                                  text.BOUNDED_STREAM_WORD_COUNT_SQL),
    "most_frequent_word": (text.most_frequent_word, text.MOST_FREQUENT_WORD_SQL),
    "parse_clicks": (logs.parse_clicks, logs.PARSE_CLICKS_SQL),
    "click_log_load": (logs.click_log_load, logs.CLICK_LOG_LOAD_SQL),
    "click_log_validation": (logs.click_log_validation, logs.CLICK_LOG_VALIDATION_SQL),
    "connect_streams": (feeds.connect_streams, feeds.CONNECT_STREAMS_SQL),
    "partition_custom": (feeds.partition_custom, feeds.PARTITION_CUSTOM_SQL),
    "broadcast_rows": (feeds.broadcast_rows, feeds.BROADCAST_ROWS_SQL),
    "reading_time_trace": (feeds.reading_time_trace, feeds.READING_TIME_TRACE_SQL),
    "user_click_sessions": (visits.user_click_sessions, visits.USER_CLICK_SESSIONS_SQL),
    "page_transitions": (visits.page_transitions, visits.PAGE_TRANSITIONS_SQL),
    "daily_visitor_report": (visits.daily_visitor_report, visits.DAILY_VISITOR_REPORT_SQL),
    "click_db_load": (outputs.click_db_load, outputs.CLICK_DB_LOAD_SQL),
    "click_topic_publish": (outputs.click_topic_publish, outputs.CLICK_TOPIC_PUBLISH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, small_dir, duck, name):
    fn, sql = CASES[name]
    df = fn(spark, small_dir)
    cols, expected = rows_of_sql(duck, sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def test_flagship_leader_is_hot_user(spark, small_dir):
    row = clicks.most_active_user_final(spark, small_dir).collect()
    assert len(row) == 1 and row[0]["user"] == "Velka"


def test_file_keywords_match_expected_sql(spark, small_dir, duck):
    df = text.file_keywords(spark, small_dir)
    cols, expected = rows_of_sql(duck, text.FILE_KEYWORDS_SQL)
    found = rows_of(df)
    assert df.columns == cols
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected])


def test_merged_history_holds_each_click_once(spark, small_dir, work):
    merged = logs.click_history_merge(spark, small_dir, output_dir=f"{work}/merged")
    sums = merged.selectExpr("count(*)", "count(distinct struct(user, url, timestamp))", "sum(log_lines)", "sum(topic_messages)").first()
    assert sums[0] == sums[1]
    assert sums[2] == logs.click_log_load(spark, small_dir, output_dir=f"{work}/log").count()
    rest = spark.read.parquet(f"{work}/merged/quarantine")
    assert sums[2] + rest.where("path is not null").count() == spark.read.parquet(f"{small_dir}/click_log.parquet").count()
    assert sums[3] + rest.where("path is null").count() == spark.read.parquet(f"{small_dir}/click_topic.parquet").count()
