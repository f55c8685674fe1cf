"""Shapes of the physical plans: pushdown, no Python rows, bounded broadcasts, exchanges."""

from __future__ import annotations

import contextlib
import io

from basketlens.operators import dedupe, enrich, reports
from basketlens.plans import reports as jobs
from basketlens.plans.inputs import event_log, item_catalog


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_filters_reach_the_scan(spark, sf001):
    text = plan(reports.daily_spend_and_customers(event_log(spark, sf001)))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    for f in ("EqualTo(event_type,purchase)", "GreaterThanOrEqual(event_time,2022-10-01T00:00)",
              "LessThanOrEqual(event_time,2023-02-28T23:59:59)"):
        assert f in pushed
    assert "ReadSchema: struct<event_time:timestamp_ntz,event_type:string,price:decimal(19,2),user_id:bigint>" in text


def test_reports_run_no_python(spark, sf001):
    for job in (jobs.sales_trend_report, jobs.customer_profile, jobs.box_stats, jobs.frequency_histogram,
                jobs.dedupe_events, jobs.enrich_events, jobs.lifecycle_tiers):
        text = plan(job(spark, sf001))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_enrichment_broadcasts_small_catalogues_only(spark, sf001):
    events, items = event_log(spark, sf001), item_catalog(spark, sf001)
    assert "BroadcastHashJoin" in plan(enrich.enrich_events(events, items))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = plan(enrich.enrich_events(events, items))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in shuffled and "SortMergeJoin" in shuffled


def test_dedupe_shuffles_by_bucket_not_by_product(spark, sf001):
    text = plan(dedupe.dedupe_events(event_log(spark, sf001)))
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert len(exchanges) == 2
    assert any("_bucket" in line for line in exchanges)
    assert not any("hashpartitioning(event_type" in line and "_bucket" not in line and "event_time" not in line
                   for line in exchanges)
    assert "HashAggregate" in text and "SortAggregate" not in text


def scans(df) -> int:
    """File scans in the plan as it ran, without those whose shuffle was used again."""
    df.toArrow()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("FileScan")


def test_events_are_scanned_once(spark, sf001):
    for job in (jobs.describe_prices, jobs.box_stats, jobs.notched_box_stats, jobs.number_events,
                jobs.previous_event_time, jobs.lifecycle_tiers):
        assert scans(job(spark, sf001)) == 1, job.__name__
    assert scans(jobs.box_outliers(spark, sf001)) == 2  # the second one returns the rows


def test_rebuilt_sessions_shuffle_the_events_twice(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.rebuild_sessions(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The other two move one row for each shopper and half hour.
    assert len([line for line in text.splitlines() if "hashpartitioning(" in line]) == 4
