"""Stored tables: rewriting is repeatable and day overwrites touch only their days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from events import DAY, event, frame
from ecomlens import jobs
from ecomlens.plans import incremental, items, kpis
from ecomlens.sources import overwrite_days, publish_table, read_or_none, replace_table


def test_replace_twice_gives_same_table(spark, data_root, scratch_dir):
    df = jobs.daily_kpis(spark, os.path.join(data_root, "sf0.001"))
    path = f"{scratch_dir}/kpis"
    replace_table(df, path)
    first = sorted(map(tuple, spark.read.parquet(path).collect()))
    replace_table(df, path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == first
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]


def test_failed_write_leaves_the_published_table(spark, scratch_dir):
    publish_table(spark.range(3), scratch_dir, "published_numbers")
    with pytest.raises(Exception, match="no more rows"):
        publish_table(spark.range(5).select(F.raise_error(F.lit("no more rows")).alias("id")), scratch_dir, "published_numbers")
    assert spark.table("published_numbers").count() == 3
    publish_table(spark.range(5), scratch_dir, "published_numbers")
    assert spark.table("published_numbers").count() == 5


def test_only_a_missing_table_reads_as_none(spark, scratch_dir):
    assert read_or_none(spark, f"{scratch_dir}/absent") is None
    spark.range(2).selectExpr("cast(id as string) v").write.text(f"{scratch_dir}/broken")
    with pytest.raises(Exception):
        read_or_none(spark, f"{scratch_dir}/broken")


def test_day_overwrite_leaves_other_days(spark, scratch_dir):
    path = f"{scratch_dir}/days"
    d2 = DAY + dt.timedelta(days=1)
    overwrite_days(kpis.daily_kpis(frame(spark, [event("page_view"), event("page_view", day=d2)])), path, "event_date")
    overwrite_days(kpis.daily_kpis(frame(spark, [event("page_view", user="u2", day=d2), event("page_view", day=d2)])),
                   path, "event_date")
    got = {r.event_date: r.total_users for r in spark.read.parquet(path).collect()}
    assert got == {DAY: 1, d2: 2}


def test_redelivered_batch_changes_nothing(spark, scratch_dir):
    batch = frame(spark, [event("purchase", txn="T1", revenue=5.0), event("purchase", txn="T1", revenue=7.0, ts=9)])
    first = sorted(map(tuple, incremental.apply_transactions_batch(spark, batch, scratch_dir).collect()))
    again = sorted(map(tuple, incremental.apply_transactions_batch(spark, batch, scratch_dir).collect()))
    assert first == again and first[0][5] == 5.0 and first[0][7] == 2


def test_resent_purchase_later_day_collapses(spark, scratch_dir):
    d2 = DAY + dt.timedelta(days=1)
    incremental.apply_transactions_batch(spark, frame(spark, [event("purchase", txn="T1", revenue=5.0)]), scratch_dir)
    out = incremental.apply_transactions_batch(
        spark, frame(spark, [event("purchase", txn="T1", revenue=9.0, day=d2, ts=100)]), scratch_dir).collect()[0]
    assert (out.revenue, out.times_reported, out.last_ts - out.first_ts) == (5.0, 2, 100)


def test_daily_rebuild_replaces_every_table(spark, data_root, scratch_dir):
    out = jobs.daily_rebuild_all(spark, os.path.join(data_root, "sf0.001"), output_root=f"{scratch_dir}/reports")
    got = {r.report: r.rows for r in out.collect()}
    assert len(got) == 18 and got["daily_kpis"] > 0 and got["item_source_performance"] > 0
    path = {r.report: r.path for r in out.collect()}["page_performance"]
    assert path.startswith(f"{scratch_dir}/reports/page_performance/")
    assert spark.read.parquet(path).count() == got["page_performance"]
    by_function = items.item_source_performance(spark.table("item_totals"), spark.table("item_cart_source_sessions"))
    view = spark.table("item_source_performance")
    assert view.dtypes == by_function.dtypes
    rounded = [[*d.columns[:-1], F.round("item_revenue", 4)] for d in (view, by_function)]
    assert view.select(*rounded[0]).exceptAll(by_function.select(*rounded[1])).count() == 0 and view.count() == by_function.count()
    assert out.filter(F.col("rows") < 0).count() == 0
