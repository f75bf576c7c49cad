"""How long sessions take from one checkout step to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import event_day, param_int, param_str, trim_space

STEPS = ["add_shipping_info", "add_payment_info", "purchase"]


def _quantile(q: float) -> Column:
    """Quantile ``q`` of the times in seconds, interpolated between the two ranks around q * (n - 1)."""
    place = q * (F.col("n") - 1)
    low = F.max(F.when(F.col("rank") == F.floor(place), F.col("micros")))
    high = F.max(F.when(F.col("rank") == F.ceil(place), F.col("micros")))
    return (low + (high - low) * F.max(place - F.floor(place))) / 1e6


def checkout_step_timing(ev: DataFrame) -> DataFrame:
    """Median and 90th-percentile seconds from the start of checkout to each later step, per
    day and market, to find slow steps.

    A session is a user and session number. Its checkout starts at the earliest
    begin_checkout, whose day and market count (of equal times the smallest, NULL last); a
    step is reached at its first event strictly later, also past midnight. Every day and
    market with checkouts has one row per step, with NULL times if no session reached it.
    Repeated rows change nothing. Times are ranked by a sort that spills, so a busy day and
    market needs no more memory than a quiet one.
    """
    name = F.col("event_name")
    market = F.upper(trim_space(param_str("market_id")))
    e = ev.select(F.col("user_pseudo_id").alias("user"), param_int("ga_session_id").alias("sid"), name.alias("step"),
                  F.col("event_timestamp").alias("ts"), event_day().alias("date"), market.alias("market_id"))
    e = e.filter(F.col("user").isNotNull() & F.col("sid").isNotNull())
    start = F.struct("ts", F.col("date").isNull().alias("no_date"), "date", F.col("market_id").isNull().alias("no_market"), "market_id")
    starts = e.filter("step = 'begin_checkout'").groupBy("user", "sid").agg(F.min(start).alias("start"))
    later = e.filter(F.col("step").isin(STEPS)).select("user", "sid", "step", "ts")
    waited = F.when(F.col("ts") > F.col("start.ts"), F.col("ts") - F.col("start.ts"))
    sessions = (starts.join(later, ["user", "sid"], "left").groupBy("user", "sid", "start")
                      .agg(*[F.min(F.when(F.col("step") == s, waited)).alias(s) for s in STEPS]))
    steps = F.explode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("micros")) for s in STEPS])).alias("s")
    group = ["date", "market_id", "step"]
    every = Window.partitionBy(*group)
    return (sessions.select("start.date", "start.market_id", steps).select("date", "market_id", "s.*")
                    .withColumns({"rank": F.row_number().over(every.orderBy(F.col("micros").asc_nulls_last())) - 1,
                                  "n": F.count("micros").over(every)})
                    .groupBy(*group)
                    .agg(F.count("*").alias("checkout_sessions"), F.count("micros").alias("step_sessions"),
                         _quantile(0.5).alias("median_seconds"), _quantile(0.9).alias("p90_seconds")))
