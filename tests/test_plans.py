"""Physical plans: batch jobs stay in the JVM and no full-size input meets one task.

* Every batch job other than the two user-function operators plans no Python
  evaluation (no Python UDF, ``mapInPandas`` or grouped pandas node).
* With the input cut into several arrival buckets, every single-partition
  exchange of a running scan sits directly above an aggregate: only small
  summaries (one row per bucket, or a top-1 candidate per task) ever move to
  one task, never the rows themselves.
"""

from __future__ import annotations

import os

import pytest

from clickflow.operators import event_time, running, wordcount
from clickflow.operators.prefix import BucketPlan
from clickflow.plans import clicks, feeds, logs, text
from clickflow.sources.tables import click_events, text_lines

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "MapInArrow")

BATCH_JOBS = [
    clicks.project_user, clicks.pair_with_one, clicks.filter_user, clicks.exclude_user,
    clicks.flatten_fields, clicks.conditional_emit, clicks.render_event,
    clicks.render_event_review, clicks.attach_event_time, clicks.watermark_audit,
    clicks.late_clicks, clicks.click_process_trace, clicks.running_clicks, clicks.running_max,
    clicks.running_max_by, clicks.most_active_user, clicks.running_clicks_final,
    clicks.running_max_final, clicks.running_max_by_final, clicks.most_active_user_final,
    clicks.running_max_report, clicks.url_view_count, clicks.url_view_count_sliding,
    clicks.top_url_per_window, clicks.render_url_view_count, clicks.partition_by_key,
    clicks.partition_index, feeds.connect_streams, feeds.partition_custom, feeds.rescale,
    feeds.broadcast_rows, feeds.reading_time_trace, logs.parse_clicks,
    logs.click_log_validation, text.tokenize, text.bounded_stream_word_count,
    text.most_frequent_word,
]


def physical_plan(df):
    """The physical plan, exchanges included, as a JVM tree.

    It is planned with adaptive execution off: that is the plan adaptive
    execution starts from, before it merges or splits partitions at run time.
    """
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan()
    finally:
        conf.set("spark.sql.adaptive.enabled", before)


def nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from nodes(children.apply(i))


PASS_THROUGH = {"Project", "Filter", "Sort", "InputAdapter", "ColumnarToRow"}


def below(node):
    """The first child of ``node`` that is not a projection, filter, sort or codegen wrapper."""
    child = node.children().apply(0)
    while child.nodeName() in PASS_THROUGH or child.nodeName().startswith("WholeStageCodegen"):
        child = child.children().apply(0)
    return child


def single_partition_inputs(df):
    found = []
    for node in nodes(physical_plan(df)):
        if node.nodeName() == "Exchange" and \
                node.outputPartitioning().toString() == "SinglePartition":
            found.append(below(node).nodeName())
    return found


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_batch_jobs_plan_no_python(spark, small_dir, job):
    names = {n.nodeName() for n in nodes(physical_plan(job(spark, small_dir)))}
    assert not [n for n in names if any(p in n for p in PYTHON_NODES)]


FORCED = BucketPlan(width=10_000, count=27)


def _scans(spark, small_dir):
    events = click_events(spark, small_dir)
    return {
        "running_clicks": running.running_clicks(events, plan=FORCED),
        "running_max_by": running.running_max_by(events, plan=FORCED),
        "most_active_user": running.most_active_user(events, plan=FORCED),
        "watermark_audit": event_time.watermark_audit(events, plan=FORCED),
        "late_clicks": event_time.late_clicks(events, plan=FORCED),
        "running_word_count": wordcount.running_word_count(
            text_lines(spark, small_dir), plan=BucketPlan(width=1_000, count=34)),
        "most_active_user_final": running.most_active_user_final(events),
    }


@pytest.mark.parametrize("name", ["running_clicks", "running_max_by", "most_active_user",
                                  "watermark_audit", "late_clicks", "running_word_count",
                                  "most_active_user_final"])
def test_only_summaries_meet_in_one_task(spark, small_dir, name):
    df = _scans(spark, small_dir)[name]
    inputs = single_partition_inputs(df)
    assert all("Aggregate" in n for n in inputs), inputs


def test_one_bucket_global_scan_is_flagged(spark, small_dir):
    # The check itself: a global scan kept in one bucket sends raw rows to one task.
    df = event_time.watermark_audit(click_events(spark, small_dir), plan=BucketPlan(1, 1))
    assert [n for n in single_partition_inputs(df) if "Aggregate" not in n]


# Scans without a key keep inputs under two minimum-size buckets in one task;
# above that they are cut into buckets (see the forced plans above).
SMALL_INPUT_GLOBAL_SCANS = {"watermark_audit", "late_clicks", "click_process_trace",
                            "most_active_user", "reading_time_trace"}


@pytest.mark.parametrize("job", [j for j in BATCH_JOBS
                                 if j.__name__ not in SMALL_INPUT_GLOBAL_SCANS],
                         ids=lambda f: f.__name__)
def test_batch_jobs_send_only_summaries_to_one_task(spark, small_dir, job):
    inputs = single_partition_inputs(job(spark, small_dir))
    assert all("Aggregate" in n for n in inputs), inputs


def test_global_scans_split_once_inputs_are_large():
    from clickflow.operators.prefix import MIN_ROWS_PER_BUCKET, OrderStats

    small = OrderStats(lo=0, hi=10**6, n=2 * MIN_ROWS_PER_BUCKET - 1)
    assert small.plan(min_buckets=8).count == 1
    large = OrderStats(lo=0, hi=10**6, n=4 * MIN_ROWS_PER_BUCKET)
    assert large.plan(min_buckets=8).count >= 4
    assert large.plan().count == 1
    huge = OrderStats(lo=0, hi=10**12, n=10**10)
    assert huge.plan(min_buckets=8).count >= 10**10 // 2_000_000


def test_sliding_windows_are_not_held_in_memory(spark, small_dir):
    """No aggregate runs over one row for each window: only clicks are grouped, before they are spread."""
    plan = [n.nodeName() for n in nodes(physical_plan(clicks.url_view_count_sliding(spark, small_dir)))]
    assert plan.count("HashAggregate") == 2 and "Window" in plan


def test_running_max_report_compresses_its_text(spark, small_dir, work):
    rows = clicks.running_max_report(spark, small_dir, f"{work}/report")
    files = [n for n in os.listdir(f"{work}/report/text") if n.startswith("part-")]
    assert files and all(n.endswith(".gz") for n in files)
    lines = spark.read.text(f"{work}/report/text")
    assert lines.count() == rows.count() and lines.exceptAll(rows.select("value")).isEmpty()
