"""Learned reports: held-out quality and stored training range."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from events import DAY, event, frame
from ecomlens.plans import models
from ecomlens.sources import Tables


def _auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_propensity_auc_on_held_out_days(spark, data_root, scratch_dir):
    ev = Tables(spark, os.path.join(data_root, "sf0.01")).events()
    scores = models.session_purchase_propensity(ev, f"{scratch_dir}/model", "2024-10-18")
    labels = models.session_features(ev).select("user_pseudo_id", "ga_session_id", "label", "start_date")
    j = scores.join(labels, ["user_pseudo_id", "ga_session_id"]).toPandas()
    assert len(j) == scores.count() and (j.start_date >= dt.date(2024, 10, 18)).all()
    assert j.score.between(0, 1).all()
    assert _auc(j.score.to_numpy(), j.label.to_numpy()) >= 0.80
    note = json.loads(spark.read.text(f"{scratch_dir}/model/training.json").first()[0])
    assert note["split"] == "2024-10-18" and note["last_start_date"] < "2024-10-18"


def test_features_never_read_outcome_events(spark, data_root):
    ev = Tables(spark, os.path.join(data_root, "sf0.001")).events()
    cut = (ev.filter(~F.col("event_name").isin(models.LEAKING_EVENTS))
             .withColumn("ecommerce", F.lit(None).cast(ev.schema["ecommerce"].dataType)))
    a = models.session_features(ev).drop("label").orderBy("user_pseudo_id", "ga_session_id").collect()
    b = models.session_features(cut).drop("label").orderBy("user_pseudo_id", "ga_session_id").collect()
    same = {(r.user_pseudo_id, r.ga_session_id): r for r in b}
    for r in a:
        if (r.user_pseudo_id, r.ga_session_id) in same:
            assert r.asDict() == {**same[(r.user_pseudo_id, r.ga_session_id)].asDict(), "start_date": r.start_date}


@pytest.mark.parametrize("cutoff", [dt.date(2024, 10, 10), dt.date(2024, 10, 17), dt.date(2024, 10, 24)])
def test_forecast_week_beats_zero_and_last_week(spark, data_root, cutoff):
    """Held-out accuracy on the next week's revenue per market."""
    ev = Tables(spark, os.path.join(data_root, "sf0.1")).events()
    history = ev.filter(F.col("event_date") <= cutoff.strftime("%Y%m%d"))
    fc = models.daily_revenue_forecast(history, horizon=7).toPandas()
    assert (fc.forecast_revenue >= 0).all() and len(fc) == 7 * fc.market_id.nunique(dropna=False)
    assert fc.date.min() == cutoff + dt.timedelta(days=1)
    daily = models.daily_market_revenue(ev).toPandas()
    week = daily[(daily.date > cutoff) & (daily.date <= cutoff + dt.timedelta(days=7))]
    before = daily[(daily.date > cutoff - dt.timedelta(days=7)) & (daily.date <= cutoff)]
    j = (fc.groupby("market_id").forecast_revenue.sum().to_frame()
         .join(week.groupby("market_id").revenue.sum(), how="left")
         .join(before.groupby("market_id").revenue.sum().rename("last_week"), how="left").fillna(0.0))
    err = np.abs(j.forecast_revenue - j.revenue).sum()
    assert err < j.revenue.abs().sum()
    assert err < np.abs(j.last_week - j.revenue).sum()


def test_forecast_keeps_orders_without_market(spark):
    rows = [event("purchase", txn="T1", revenue=10.0, market="\u00a0us\t"), event("purchase", txn="T1", revenue=10.0, ts=5),
            event("purchase", revenue=4.0, ts=1),
            event("purchase", txn="T2", revenue=8.0, market=None)]
    daily = {r.market_id: r.revenue for r in models.daily_market_revenue(frame(spark, rows)).collect()}
    assert daily == {"US": 10.0, None: 8.0}
    forecast = models.daily_revenue_forecast(frame(spark, rows), horizon=2).collect()
    assert sorted((r.market_id or "", (r.date - DAY).days, r.level) for r in forecast) == [("", 1, 8.0), ("", 2, 8.0), ("US", 1, 10.0), ("US", 2, 10.0)]
    assert models.daily_revenue_forecast(frame(spark, [])).count() == 0


def test_forecast_reads_all_history_and_favours_recent_days(spark):
    old = DAY - dt.timedelta(days=28)
    rows = [event("purchase", txn="T1", revenue=30.0, day=old), event("page_view")]
    level = models.daily_revenue_forecast(frame(spark, rows), horizon=1, half_life=28.0).first().level
    assert level == pytest.approx(15.0 / sum(0.5 ** (age / 28) for age in range(29)))
