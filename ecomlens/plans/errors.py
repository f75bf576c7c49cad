"""Checkout errors and recovery.

An error event is any event with an ``error_id`` parameter whose string value is
exactly the error of interest (``checkout`` by default), whatever the event name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import event_day, has_param_string, param_int, param_str
from ecomlens.operators import with_rates

CHECKOUT_ERROR = "checkout"


def checkout_errors(ev: DataFrame, error_id: str = CHECKOUT_ERROR) -> DataFrame:
    """Per market and event day: sessions that began checkout, and of these the ones
    with the error, with payment info and with a purchase.

    Sessions are the bare session number, so users who share one merge; flags count
    only within the same day and market. Pairs without checkouts keep zero rows.
    """
    name = F.col("event_name")
    groups = (ev.select(event_day().alias("date"),
                        param_str("market_id").alias("market_id"),
                        param_int("ga_session_id").alias("sid"),
                        (name == "begin_checkout").alias("begun"),
                        has_param_string("error_id", error_id).alias("error"),
                        (name == "add_payment_info").alias("payment"),
                        (name == "purchase").alias("purchased"))
                .groupBy("date", "market_id", "sid")
                .agg(*[F.bool_or(c).alias(c) for c in ["begun", "error", "payment", "purchased"]]))
    counted = F.col("sid").isNotNull() & F.col("begun")
    return (groups.groupBy("market_id", "date")
            .agg(F.count_if(counted).alias("total_checkout_sessions"),
                 F.count_if(counted & F.col("error")).alias("sessions_with_error"),
                 F.count_if(counted & F.col("payment")).alias("sessions_with_payment_info"),
                 F.count_if(counted & F.col("purchased")).alias("sessions_with_purchase")))


def checkout_error_rates(ev: DataFrame, error_id: str = CHECKOUT_ERROR) -> DataFrame:
    """:func:`checkout_errors` with error, payment-info and purchase shares."""
    return with_rates(checkout_errors(ev, error_id), "total_checkout_sessions", {
        "error_rate": "sessions_with_error",
        "payment_info_rate": "sessions_with_payment_info",
        "purchase_rate": "sessions_with_purchase",
    })


def error_state(ev: DataFrame, error_id: str = CHECKOUT_ERROR, keep_all: bool = False) -> DataFrame:
    """Per user (rows without a user form one group): the first error and the last purchase.

    ``first`` is the smallest (timestamp, event day, market) among the user's error
    events, so ties go to the earliest day, then the smallest market with NULL first.
    ``last_purchase_ts`` is the latest timestamp of a purchase event. Both are plain
    aggregates, so a very active user is combined map-side. Only errors and purchases are
    grouped. With ``keep_all`` buyers without an error stay (their purchases matter when
    state is merged incrementally).
    """
    is_error = has_param_string("error_id", error_id)
    state = (ev.filter(is_error | (F.col("event_name") == "purchase"))
              .select("user_pseudo_id",
                      F.when(is_error, F.struct(F.col("event_timestamp").alias("ts"),
                                                F.col("event_date"),
                                                param_str("market_id").alias("market_id"))).alias("err"),
                      F.when(F.col("event_name") == "purchase", F.col("event_timestamp")).alias("purchase_ts"))
              .groupBy("user_pseudo_id")
              .agg(F.min("err").alias("first"), F.max("purchase_ts").alias("last_purchase_ts")))
    return state if keep_all else state.filter(F.col("first").isNotNull())


def first_checkout_error(ev: DataFrame, error_id: str = CHECKOUT_ERROR) -> DataFrame:
    """Each user's first checkout error and whether a purchase followed it."""
    s = error_state(ev, error_id).filter(F.col("user_pseudo_id").isNotNull())
    return s.select(
        "user_pseudo_id",
        F.col("first.ts").alias("first_error_ts"),
        event_day(F.col("first.event_date")).alias("first_error_date"),
        F.col("first.market_id").alias("market_id"),
        "last_purchase_ts",
        F.coalesce(F.col("last_purchase_ts") > F.col("first.ts"), F.lit(False)).alias("recovered"),
    )


def cohorts_from_state(state: DataFrame) -> DataFrame:
    """Cohort table from per-user error state (see :func:`error_state`)."""
    state = state.filter(F.col("first").isNotNull())
    recovered = F.coalesce(F.col("last_purchase_ts") > F.col("first.ts"), F.lit(False))
    return (state.select(event_day(F.col("first.event_date")).alias("first_error_date"),
                         F.col("first.market_id").alias("market_id"),
                         "user_pseudo_id", recovered.alias("recovered"))
            .groupBy("first_error_date", "market_id")
            .agg(F.count("user_pseudo_id").alias("total_users_with_error"),
                 F.count_if(F.col("user_pseudo_id").isNotNull() & F.col("recovered")).alias("recovered_users")))


def error_recovery(ev: DataFrame, error_id: str = CHECKOUT_ERROR) -> DataFrame:
    """Users by day and market of their first checkout error, and how many of them
    made any purchase strictly later (any market, any session)."""
    return cohorts_from_state(error_state(ev, error_id))


def error_recovery_rates(ev: DataFrame, error_id: str = CHECKOUT_ERROR) -> DataFrame:
    """:func:`error_recovery` with the recovered share of each cohort."""
    return with_rates(error_recovery(ev, error_id), "total_users_with_error",
                      {"recovery_rate": "recovered_users"})
