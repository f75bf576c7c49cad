"""Landing pages: how sessions that enter the site on each page go on to behave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import base_url, event_day, param_int, param_str, valid_transaction


def landing_page_performance(ev: DataFrame) -> DataFrame:
    """Per landing day and landing base URL: sessions, bounced sessions (exactly one
    page_view), sessions with an add_to_cart, sessions with a usable transaction id, and
    the bounce and purchase shares of the sessions.

    A session is (user, integer session number), both set. Its landing page is the base
    URL (text before the first '?' or '#') of its earliest page_view with a page_location,
    ordered by timestamp, then day, then URL; sessions without such a view are left out.
    A session bounced if it has one page view; a view delivered twice (equal time and URL)
    counts once. Each session is one aggregate over its own events, so no join is needed and a very
    long session is combined map-side like any other group.
    """
    name = F.col("event_name")
    is_view = name == "page_view"
    base = base_url(param_str("page_location"))
    sessions = (ev.select("user_pseudo_id", param_int("ga_session_id").alias("sid"), F.when(is_view, F.struct("event_timestamp", param_str("page_location"))).alias("_view"),
                          F.when(is_view & base.isNotNull(),
                                 F.struct(F.col("event_timestamp").alias("ts"), event_day().alias("date"),
                                          base.alias("base"))).alias("_landing"),
                          (name == "add_to_cart").alias("_cart"),
                          valid_transaction().isNotNull().alias("_buy"))
                  .filter(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull())
                  .groupBy("user_pseudo_id", "sid")
                  .agg(F.min("_landing").alias("landing"), F.count_distinct("_view").alias("page_views"),
                       F.bool_or("_cart").alias("cart"), F.bool_or("_buy").alias("buy"))
                  .filter(F.col("landing").isNotNull()))
    counts = (sessions.groupBy(F.col("landing.date").alias("date"), F.col("landing.base").alias("landing_page"))
                      .agg(F.count("*").alias("sessions"),
                           F.count_if(F.col("page_views") == 1).alias("bounced_sessions"),
                           F.count_if("cart").alias("add_to_cart_sessions"),
                           F.count_if("buy").alias("purchase_sessions")))
    return counts.select(
        "*",
        (F.col("bounced_sessions") / F.col("sessions")).alias("bounce_rate"),
        (F.col("purchase_sessions") / F.col("sessions")).alias("purchase_rate"))
