"""Plan shape: filters reach the scan, only needed columns are read, no Python row
evaluation and no Cartesian products in the reports."""

from __future__ import annotations

import os
import re

import pytest

from ecomlens import jobs
from ecomlens.functions import row_digest
from ecomlens.streaming import carts

REPORTS = ["daily_kpis", "search_user_kpis", "pdp_funnel", "catalog_funnel", "market_purchase_funnel",
           "segment_funnel", "registration_funnel", "revenue_per_user", "checkout_errors", "error_recovery",
           "cart_adds_by_page", "item_cart_volume", "item_engagement", "page_performance", "brand_daily_performance",
           "category_daily_performance", "session_rollup", "event_quality_checks", "item_coview_pairs"]


def _plan(df) -> str:
    """The formatted physical plan, with scan details untruncated."""
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, (name, bad)


def test_host_filter_and_day_range_are_pushed_down(spark, data_root):
    plan = _plan(jobs.daily_kpis(spark, os.path.join(data_root, "sf0.001"), start="2024-09-05", end="2024-09-09"))
    assert "EqualTo(device.web_info.hostname,shop.example.com)" in plan
    assert "GreaterThanOrEqual(shard_date,2024-09-05)" in plan


def test_scan_reads_only_needed_fields(spark, data_root):
    plan = _plan(jobs.daily_kpis(spark, os.path.join(data_root, "sf0.001")))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "event_name" in schema and "user_pseudo_id" in schema
    assert "items" not in schema and "event_timestamp" not in schema and "float_value" not in schema


def _inputs(plan: str, step: str) -> str:
    """Columns of the rows that enter the steps of one kind."""
    return "\n".join(re.findall(rf"^\(\d+\) {step}\b.*\nInput[^\n]*", plan, re.M))


def test_quality_checks_shuffle_no_whole_rows(spark, data_root):
    moved = _inputs(_plan(jobs.event_quality_checks(spark, os.path.join(data_root, "sf0.001"))), "Exchange")
    assert "shard_date" in moved and "event_params" not in moved


def test_session_rollup_sorts_no_nested_columns(spark, data_root):
    ordered = _inputs(_plan(jobs.session_rollup(spark, os.path.join(data_root, "sf0.001"))), "Sort")
    assert "event_date" in ordered and "event_params" not in ordered and "_extract_" not in ordered


def test_cart_abandonment_sorts_no_nested_columns(spark, data_root):
    ordered = _inputs(_plan(jobs.cart_abandonment(spark, os.path.join(data_root, "sf0.001"))), "Sort")
    assert "event_date" in ordered and "event_params" not in ordered and "_extract_" not in ordered


def test_segment_funnel_copies_no_row_per_count(spark, data_root):
    plan = _plan(jobs.segment_funnel(spark, os.path.join(data_root, "sf0.001")))
    assert "HashAggregate" in plan and "Expand" not in plan


def test_segment_funnel_sends_no_row_per_segment(spark, data_root):
    moved = _inputs(_plan(jobs.segment_funnel(spark, os.path.join(data_root, "sf0.001"))), "Exchange")
    assert "page_title" in moved and "Segment" not in moved


def test_page_performance_copies_no_row_per_count(spark, data_root):
    plan = _plan(jobs.page_performance(spark, os.path.join(data_root, "sf0.001")))
    assert "HashAggregate" in plan and "Expand" not in plan


@pytest.mark.parametrize("name", ["event_quality_checks", "cart_adds_by_page", "enriched_page_views"])
def test_rows_without_a_match_are_not_sent(spark, data_root, name):
    assert "bits" in _inputs(_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))), "BroadcastExchange")


def test_abandoned_carts_shuffle_no_whole_events(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(carts, "start_stream", lambda totals, *_: totals)
    moved = _inputs(_plan(carts.abandoned_carts_stream(spark, str(tmp_path), "", "")), "Exchange")
    assert "facts" in moved and "event_params" not in moved


def test_row_digests_agree_with_grouping(spark):
    rows = [(0.0, "a", None), (-0.0, "a", None), (None, "a", None), (0.0, None, "a"), (0.0, '":-0.0,', None), (0.0, '":0.0,', None)]
    df = spark.createDataFrame([((x,), [y, z], x) for x, y, z in rows], "n struct<v:double>, t array<string>, m double")
    assert df.select(row_digest(df.columns)).distinct().count() == df.groupBy(*df.columns).count().count() == 5
