"""Approximate reports for long ranges: sketch-based distinct counts, quantiles and
frequent pages. Row sets and plain counts stay exact; only the named estimates are
approximate, each within a stated bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import base_url, event_day, param_str, session_key
from ecomlens.operators.sketches import frequent_items
from ecomlens.plans.items import view_dwell

_PAGE_EVENTS = ["page_view", "screen_view"]


def approx_sessions_by_page(ev: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Per event day and base URL (NULL URL forming a group): exact page views and a
    HyperLogLog++ estimate of distinct sessions (relative standard error ``rsd``)."""
    return (ev.filter(F.col("event_name").isin(_PAGE_EVENTS))
              .select(event_day().alias("date"), base_url(param_str("page_location")).alias("base_url"),
                      session_key().alias("S"))
              .groupBy("date", "base_url")
              .agg(F.count("*").alias("page_views"), F.approx_count_distinct("S", rsd).alias("sessions")))


def approx_dwell_quantiles(ev: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event day: number of item-view dwell values and their approximate median,
    90th and 99th percentiles (Greenwald-Khanna sketch; rank error 1/``accuracy``).

    Each item-view event with a session and a later event counts once."""
    d = view_dwell(ev).filter(F.col("dwell").isNotNull())
    q = F.percentile_approx("dwell", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("date").agg(F.count("*").alias("views"), q.alias("_q"))
             .select("date", "views", *[F.col("_q")[i].cast("bigint").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_pages(ev: DataFrame, phi: float = 0.01) -> DataFrame:
    """Per event day, the base URLs with more than ``phi`` of the day's page views, with
    lower-bound view counts, computed with bounded memory per task."""
    rows = (ev.filter(F.col("event_name").isin(_PAGE_EVENTS))
              .select(event_day().alias("date"), base_url(param_str("page_location")).alias("base_url")))
    top = frequent_items(rows, "date", "base_url", phi)
    return top.select("date", "base_url", F.col("est").alias("est_views"), F.col("total").alias("total_views"))
