"""Entity roll-ups: one row per session, one row per user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import event_day, param_double, param_int, param_str, valid_transaction
from ecomlens.plans.funnels import session_attributes


def session_rollup(ev: DataFrame) -> DataFrame:
    """One row per session (user and session number, both set) over all its rows in the
    range: span, start day, event and page counts, landing page, market, funnel flags
    and distinct usable transactions.

    The landing page is the URL of the earliest page or screen view, ties going to the
    smallest non-NULL URL; it is one ``min`` over a (time, URL-is-NULL, URL) struct.
    """
    name = F.col("event_name")
    is_page = name.isin("page_view", "screen_view")
    # Grouping may sort its rows, so they carry single values, not the nested columns.
    rows = session_attributes(ev).select("user_pseudo_id", "ga_session_id", "event_timestamp", "event_date", "event_name",
                                         F.when(is_page, param_str("page_location")).alias("url"),
                                         param_str("market_id").alias("market_id"), valid_transaction().alias("transaction_id"))
    return (rows.groupBy("user_pseudo_id", "ga_session_id")
            .agg(F.min("event_timestamp").alias("start_ts"),
                 F.max("event_timestamp").alias("end_ts"),
                 F.min(F.struct("event_timestamp", "event_date")).alias("_first"),
                 F.count("*").alias("events"),
                 F.count_if(is_page).alias("page_views"),
                 F.min(F.when(is_page, F.struct(F.col("event_timestamp").alias("t"),
                                                F.col("url").isNull().alias("n"), F.col("url").alias("u")))).alias("_landing"),
                 F.max("market_id").alias("market_id"),
                 F.coalesce(F.bool_or(name == "view_item"), F.lit(False)).alias("viewed_item"),
                 F.coalesce(F.bool_or(name == "add_to_cart"), F.lit(False)).alias("added_to_cart"),
                 F.coalesce(F.bool_or(name == "begin_checkout"), F.lit(False)).alias("began_checkout"),
                 F.count_distinct("transaction_id").alias("transactions"))
            .select("user_pseudo_id", "ga_session_id", "start_ts", "end_ts",
                    event_day(F.col("_first.event_date")).alias("start_date"), "events", "page_views",
                    F.col("_landing.u").alias("landing_page"), "market_id", "viewed_item", "added_to_cart",
                    "began_checkout", "transactions"))


def user_day_rollup(ev: DataFrame) -> DataFrame:
    """One row per user and shard day: activity, sessions, search, purchase and revenue."""
    name = F.col("event_name")
    revenue = F.when(name == "purchase", param_double("value").cast("decimal(38,9)"))
    return (ev.filter(F.col("user_pseudo_id").isNotNull())
              .groupBy(F.col("shard_date").alias("date"), "user_pseudo_id")
              .agg(F.count("*").alias("events"),
                   F.count_distinct(param_int("ga_session_id")).alias("sessions"),
                   F.max(param_str("market_id")).alias("market_id"),
                   F.bool_or(name.isin("user_engagement", "session_start")).alias("active"),
                   F.bool_or(name == "view_search_results").alias("searched"),
                   F.bool_or(name == "purchase").alias("purchased"),
                   F.sum(revenue).cast("double").alias("revenue"),
                   F.min("event_timestamp").alias("first_ts"),
                   F.max("event_timestamp").alias("last_ts")))
