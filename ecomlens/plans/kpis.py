"""Daily site KPIs on one host: users, sessions and users reaching each cart step.

Both reports first roll events up to one row per (day, user, session key) with step
flags. That pre-aggregation combines map-side, so a very active user costs one row
per task rather than one per event; the distinct counts of the second step then run
over session-level rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import session_key, valid_transaction

DEFAULT_HOST = "shop.example.com"

_STEP_NAMES = {
    "atc": "add_to_cart",
    "view_cart": "view_cart",
    "checkout": "begin_checkout",
}


def _host_rows(ev: DataFrame, host: str | None) -> DataFrame:
    """Day, user, session key and step flags of each event on ``host``."""
    e = ev if host is None else ev.filter(F.col("device.web_info.hostname") == F.lit(host))
    name = F.col("event_name")
    return e.select(
        F.col("shard_date").alias("event_date"),
        F.col("user_pseudo_id").alias("user"),
        session_key().alias("S"),
        *[(name == F.lit(n)).alias(flag) for flag, n in _STEP_NAMES.items()],
        valid_transaction().isNotNull().alias("txn"),
        (name == F.lit("view_search_results")).alias("search"))


def _session_days(ev: DataFrame, host: str | None) -> DataFrame:
    """One row per (shard day, user, session key) on ``host`` with step flags."""
    return (_host_rows(ev, host).groupBy("event_date", "user", "S")
             .agg(*[F.bool_or(c).alias(c) for c in [*_STEP_NAMES, "txn", "search"]]))


def _count_kpis(rows: DataFrame, checkout_name: str, approx_rsd: float | None = None) -> DataFrame:
    def distinct(c):
        return (F.approx_count_distinct(c, approx_rsd) if approx_rsd is not None
                else F.count_distinct(c))

    user = F.col("user")
    return rows.groupBy("event_date").agg(
        distinct(user).alias("total_users"),
        distinct(F.col("S")).alias("sessions"),
        distinct(F.when(F.col("atc"), user)).alias("users_with_add_to_cart"),
        distinct(F.when(F.col("view_cart"), user)).alias("users_with_view_cart"),
        distinct(F.when(F.col("checkout"), user)).alias(checkout_name),
        distinct(F.when(F.col("txn"), user)).alias("users_with_transaction"),
    )


def daily_kpis(ev: DataFrame, host: str | None = DEFAULT_HOST) -> DataFrame:
    """Per shard day on ``host``: distinct users and sessions, and distinct users with an
    add_to_cart, view_cart, begin_checkout event and with a usable transaction id.

    Steps are independent and unordered; a later step may exceed an earlier one.
    """
    return _count_kpis(_session_days(ev, host), "users_with_begin_CheckOut")


def approx_daily_kpis(ev: DataFrame, host: str | None = DEFAULT_HOST, rsd: float = 0.015) -> DataFrame:
    """:func:`daily_kpis` with HyperLogLog++ distinct counts (relative standard error
    ``rsd``), for dashboards over long ranges. Day rows are exact. Each task sketches the
    events it reads, so only sketches are shuffled."""
    return _count_kpis(_host_rows(ev, host), "users_with_begin_CheckOut", approx_rsd=rsd)


def search_user_kpis(ev: DataFrame, host: str | None = DEFAULT_HOST) -> DataFrame:
    """:func:`daily_kpis` restricted to users who searched on the host that day.

    All of a searching user's host events of that day count, including those before
    the search. The qualifying (day, user) pairs are found by an aggregate and applied
    with a semi join, which adaptive execution can split for a hot user.
    """
    rows = _session_days(ev, host)
    searchers = (rows.filter(F.col("user").isNotNull())
                     .groupBy("event_date", "user")
                     .agg(F.bool_or("search").alias("searched"))
                     .filter("searched").drop("searched"))
    kept = rows.join(searchers, ["event_date", "user"], "left_semi")
    return _count_kpis(kept, "users_with_begin_checkout")
