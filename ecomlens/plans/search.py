"""Site-search term performance: which search terms lead to cart adds and purchases.

A session's searches for one term are anchored at its first search for that term; the
session counts as converting when it has an add-to-cart (or a purchase with a usable
transaction id) strictly after that anchor. "Strictly later" is tested against the
session's latest event of each kind, so the join carries one row per session rather
than one per event pair, however many events a session has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import event_day, param_int, param_str, trim_space, valid_transaction

_SESSION = ["user_pseudo_id", "sid"]


def search_anchors(ev: DataFrame) -> DataFrame:
    """One row per (user, session id, normalised term): the first search's timestamp,
    day and market (earliest timestamp, then day, then market with NULL first) and the
    number of search events for the term in the session.

    Search rows are view_search_results events with non-NULL user and integer session id
    and a search_term that is non-empty after trimming; the term is lower-cased and the
    market upper-cased after trimming.
    """
    rows = (ev.filter(F.col("event_name") == "view_search_results")
              .select("user_pseudo_id", param_int("ga_session_id").alias("sid"), "event_timestamp",
                      event_day().alias("date"),
                      F.upper(trim_space(param_str("market_id"))).alias("market_id"),
                      F.lower(trim_space(param_str("search_term"))).alias("search_term"))
              .filter(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull()
                      & F.col("search_term").isNotNull() & (F.col("search_term") != "")))
    first = F.min(F.struct("event_timestamp", "date", "market_id")).alias("first")
    return (rows.groupBy(*_SESSION, "search_term")
                .agg(first, F.count("*").alias("searches"))
                .select(*_SESSION, "search_term", "searches",
                        F.col("first.event_timestamp").alias("first_ts"),
                        F.col("first.date").alias("date"), F.col("first.market_id").alias("market_id")))


def session_outcome_times(ev: DataFrame) -> DataFrame:
    """Per (user, session id): latest add_to_cart timestamp and latest timestamp of a
    purchase with a usable transaction id (NULL when there is none)."""
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    return (ev.filter(name.isin("add_to_cart", "purchase"))
              .select("user_pseudo_id", param_int("ga_session_id").alias("sid"),
                      F.when(name == "add_to_cart", ts).alias("cart_ts"),
                      F.when((name == "purchase") & valid_transaction().isNotNull(), ts).alias("buy_ts"))
              .filter(F.col("user_pseudo_id").isNotNull() & F.col("sid").isNotNull())
              .groupBy(*_SESSION)
              .agg(F.max("cart_ts").alias("last_cart_ts"), F.max("buy_ts").alias("last_buy_ts")))


def search_term_performance(ev: DataFrame) -> DataFrame:
    """Per day and market of the first search, and normalised search term: sessions that
    searched the term, their distinct users, their search events for the term, sessions
    with an add-to-cart after the first search, sessions with a purchase after it, and
    the two shares of searching sessions (NULL never occurs: every group has a session).

    Columns: date, market_id, search_term, search_sessions, search_users, searches,
    sessions_with_add_to_cart_after, sessions_with_purchase_after,
    search_to_cart_rate, search_to_purchase_rate.
    """
    anchors = search_anchors(ev)
    outcomes = session_outcome_times(ev)
    flagged = (anchors.join(outcomes, _SESSION, "left")
                      .select("date", "market_id", "search_term", "user_pseudo_id", "searches",
                              F.coalesce(F.col("last_cart_ts") > F.col("first_ts"), F.lit(False)).alias("cart_after"),
                              F.coalesce(F.col("last_buy_ts") > F.col("first_ts"), F.lit(False)).alias("buy_after")))
    counts = (flagged.groupBy("date", "market_id", "search_term")
                     .agg(F.count("*").alias("search_sessions"),
                          F.count_distinct("user_pseudo_id").alias("search_users"),
                          F.sum("searches").alias("searches"),
                          F.count_if("cart_after").alias("sessions_with_add_to_cart_after"),
                          F.count_if("buy_after").alias("sessions_with_purchase_after")))
    return counts.select(
        "*",
        F.try_divide(F.col("sessions_with_add_to_cart_after").cast("double"), F.col("search_sessions"))
         .alias("search_to_cart_rate"),
        F.try_divide(F.col("sessions_with_purchase_after").cast("double"), F.col("search_sessions"))
         .alias("search_to_purchase_rate"))
