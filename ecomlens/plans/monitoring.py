"""Daily monitoring: unusual days of a market, and visitors that are no people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import event_day, has_param_string, param_int, param_str, trim_space
from ecomlens.plans.errors import CHECKOUT_ERROR
from ecomlens.plans.kpis import DEFAULT_HOST, daily_kpis

METRICS = ["total_users", "add_to_cart_users", "purchase_users", "users_with_error"]
SECOND = 1_000_000
# Seconds after which a visitor's next session doesn't continue a series.
PAUSE = 6 * 3_600


def median(values: Column) -> Column:
    """The median of an array of numbers; the mean of the middle two if their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def market_days(ev: DataFrame) -> DataFrame:
    """METRICS per date and market, from each market's first date to the last date of any, with 0 on days without rows."""
    name = F.col("event_name")
    flags = [F.lit(True), name == "add_to_cart", name == "purchase", has_param_string("error_id", CHECKOUT_ERROR)]
    seen = ev.select(event_day().alias("date"), F.upper(trim_space(param_str("market_id"))).alias("market_id"), "user_pseudo_id",
                     *[f.alias(m) for f, m in zip(flags, METRICS)]).filter("date is not null and market_id is not null")
    users = seen.groupBy("date", "market_id", "user_pseudo_id").agg(*[F.max(m).alias(m) for m in METRICS])
    counts = users.groupBy("date", "market_id").agg(*[F.count_if(F.col(m) & F.col("user_pseudo_id").isNotNull()).alias(m) for m in METRICS])
    last = counts.agg(F.max("date").alias("last"))  # one row
    days = (counts.groupBy("market_id").agg(F.min("date").alias("first")).join(F.broadcast(last), how="cross")
                  .select("market_id", F.explode(F.sequence("first", "last")).alias("date")))
    return days.join(counts, ["date", "market_id"], "left").fillna(0, METRICS)


def kpi_anomalies(ev: DataFrame, threshold: float = 5.0, days: int = 28, min_days: int = 14) -> DataFrame:
    """Each market's daily metrics beside the median of the ``days`` days before, and whether they depart from it.

    A day is an anomaly if it differs from the expected value by more than ``threshold`` times
    the usual deviation, the median of those days' distances from their median, which is at
    least 1. Days with fewer than ``min_days`` days before them are left out.
    """
    series = market_days(ev).unpivot(["date", "market_id"], METRICS, "metric", "value")
    before = Window.partitionBy("market_id", "metric").orderBy("date").rowsBetween(-days, -1)
    rows = series.withColumn("past", F.collect_list("value").over(before)).filter(F.size("past") >= min_days)
    rows = rows.withColumn("expected", median(F.col("past")))
    spread = F.greatest(median(F.transform("past", lambda v: F.abs(v - F.col("expected")))), F.lit(1.0))
    return (rows.withColumn("spread", spread)
                .select("date", "market_id", "metric", "value", "expected", "spread",
                        (F.abs(F.col("value") - F.col("expected")) > threshold * F.col("spread")).alias("is_anomaly")))


def visitor_profiles(ev: DataFrame) -> DataFrame:
    """How each visitor behaves: sessions per active day, events per session, hours of the day
    with sessions, steadiness of the gaps between sessions, length of sessions, and pages seen.
    Gaps over six hours are pauses and don't count."""
    hour = F.col("event_timestamp") / (3_600 * SECOND)
    sessions = (ev.filter("user_pseudo_id is not null").groupBy("user_pseudo_id", param_int("ga_session_id").alias("sid"))
                  .agg(F.min("event_timestamp").alias("start"), F.count("*").alias("events"), F.max("event_timestamp").alias("end")))
    pages = (ev.filter("user_pseudo_id is not null").select("user_pseudo_id", param_str("page_location").alias("page")).distinct()
               .groupBy("user_pseudo_id").agg(F.count("page").alias("pages")))
    day = F.floor(F.col("start") / (86_400 * SECOND))
    # Gaps are taken within a day, so a visitor with very many sessions is spread over tasks.
    order = Window.partitionBy("user_pseudo_id", "day").orderBy("start")
    gaps = sessions.withColumn("day", day).withColumn("gap", (F.col("start") - F.lag("start").over(order)) / SECOND)
    gaps = gaps.withColumn("gap", F.when(F.col("gap") <= PAUSE, F.col("gap")))
    return (gaps.groupBy("user_pseudo_id")
                .agg(F.count("*").alias("sessions"), F.count_distinct("day").alias("days"), F.sum("events").alias("events"),
                     F.count_distinct(F.floor(F.col("start") / (3_600 * SECOND)) % 24).alias("hours"),
                     F.try_divide(F.stddev_pop("gap"), F.avg("gap")).alias("gap_variation"), F.avg((F.col("end") - F.col("start")) / SECOND).alias("seconds"))
                .join(pages, "user_pseudo_id"))


def automated_visitors(ev: DataFrame, min_sessions: int = 20, hours: int = 22, steadiness: float = 0.1, pace: float = 1.0) -> DataFrame:
    """(user_pseudo_id, reason) of the visitors that behave like programs.

    With at least ``min_sessions`` sessions, a visitor is automated if they come at ``hours`` or
    more different hours of the day, since people sleep; or at even intervals (gaps that vary by
    less than the share ``steadiness`` of their mean); or if they send more than ``pace`` events a second on average.
    Many sessions, pages or orders alone are no sign: heavy users have them too.
    """
    rate = F.try_divide(F.col("events"), F.col("sessions") * F.col("seconds"))
    reason = (F.when(F.col("hours") >= hours, "around the clock")
               .when(F.col("gap_variation") < steadiness, "even intervals")
               .when(rate > pace, "faster than a person"))
    return visitor_profiles(ev).filter(F.col("sessions") >= min_sessions).select("user_pseudo_id", reason.alias("reason")).filter("reason is not null")


def people_kpis(ev: DataFrame, host: str | None = DEFAULT_HOST, **rules) -> DataFrame:
    """The daily KPIs without automated visitors. Rows without a user id stay."""
    return daily_kpis(ev.join(automated_visitors(ev, **rules).select("user_pseudo_id"), "user_pseudo_id", "left_anti"), host)
