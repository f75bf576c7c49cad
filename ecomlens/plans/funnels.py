"""Funnel reports: page-cohort funnels, market funnel, segment funnel, registration,
revenue per user, ordered checkout funnel and cart abandonment.

Every report rolls events up to an entity (session, session-day or user-day) first and
counts entities afterwards, so shuffles carry pre-aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import (
    base_url,
    event_day,
    page_path,
    param_double,
    param_int,
    param_str,
    rx,
    session_key,
    trim_space,
    valid_transaction,
)
from ecomlens.operators import expand_segments, item_rows, null_safe_join, with_rates
from ecomlens.plans.kpis import DEFAULT_HOST

# URL rules of the page-cohort funnels (unanchored searches on the full URL).
PDP_URL = r"/categories/.*/.+"
PCP_URL = r"/categories/[^/]+/?(\?|$)"
VARIANT_URL = r"[?&]variationCode="

# Site segments of a session, tested on URL paths.
SEGMENT_NAMES = ["1. Overall", "2. Search", "3. PCP", "4. Product", "5. Cart", "6. My Account"]
PCP_PATH = r"^(.*/)?categories/[^/]+/$"
PRODUCT_PATH = r"^(.*/)?categories/[^/]+/[^/]+/?$"

NOT_SET = "(not set)"

_FUNNEL_EVENTS = ["page_view", "screen_view", "add_to_cart", "view_cart", "begin_checkout", "purchase"]


def _money(c: Column) -> Column:
    """Money as an exact decimal, so sums are independent of row order."""
    return c.cast("decimal(38,9)")


# --------------------------------------------------------------------------- page cohorts

def _matches(url: Column, pattern: str) -> Column:
    return F.coalesce(url.rlike(rx(pattern)), F.lit(False))


def page_cohort_funnel(ev: DataFrame, url_match: Column, host: str | None,
                       users_col: str = "total_users", sessions_col: str = "total_sessions") -> DataFrame:
    """Daily funnel of the sessions that viewed a matching page.

    Cohort rows are distinct (day, user, session key) of matching page or screen views.
    Each cohort session gets its outcomes over all its funnel events in the range
    (view_cart, add_to_cart, begin_checkout flags and the number of distinct usable
    transaction ids); a session seen on two days credits both days.
    """
    e = ev.filter(F.col("event_name").isin(_FUNNEL_EVENTS))
    if host is not None:
        e = e.filter(F.col("device.web_info.hostname") == F.lit(host))
    name = F.col("event_name")
    e = e.select(
        F.col("shard_date").alias("date"),
        F.col("user_pseudo_id").alias("user"),
        session_key().alias("S"),
        (name.isin("page_view", "screen_view") & url_match).alias("cohort_view"),
        (name == "view_cart").alias("vc"),
        (name == "add_to_cart").alias("atc"),
        (name == "begin_checkout").alias("bc"),
        valid_transaction().alias("txn"),
    )
    cohort = e.filter("cohort_view").select("date", "user", "S").distinct()
    outcomes = (e.filter(F.col("S").isNotNull()).groupBy("S")
                 .agg(F.bool_or("vc").alias("vc"), F.bool_or("atc").alias("atc"),
                      F.bool_or("bc").alias("bc"), F.count_distinct("txn").alias("T")))
    rows = cohort.join(outcomes, "S", "left")
    user = F.col("user")
    return rows.groupBy("date").agg(
        F.count_distinct(user).alias(users_col),
        F.count_distinct("S").alias(sessions_col),
        F.count_distinct(F.when(F.col("vc"), user)).alias("users_with_view_cart"),
        F.count_distinct(F.when(F.col("atc"), user)).alias("users_with_add_to_cart"),
        F.count_distinct(F.when(F.col("bc"), user)).alias("users_with_begin_checkout"),
        F.count_distinct(F.when(F.col("T") > 0, user)).alias("users_with_transaction"),
        F.coalesce(F.sum("T"), F.lit(0)).cast("bigint").alias("total_transactions"),
    )


def _url() -> Column:
    return param_str("page_location")


def pdp_funnel(ev: DataFrame, host: str | None = DEFAULT_HOST) -> DataFrame:
    """Funnel of sessions that viewed a product page (not a variant URL) on ``host``."""
    url = _url()
    match = _matches(url, PDP_URL) & ~_matches(url, VARIANT_URL)
    return page_cohort_funnel(ev, match, host)


def pcp_funnel(ev: DataFrame, host: str | None = DEFAULT_HOST) -> DataFrame:
    """Funnel of sessions that viewed a category landing page (not a variant URL) on ``host``."""
    url = _url()
    match = _matches(url, PCP_URL) & ~_matches(url, VARIANT_URL)
    return page_cohort_funnel(ev, match, host)


def catalog_funnel(ev: DataFrame) -> DataFrame:
    """Funnel of sessions that viewed a product or category page, on any host."""
    url = _url()
    match = (_matches(url, PDP_URL) | _matches(url, PCP_URL)) & ~_matches(url, VARIANT_URL)
    return page_cohort_funnel(ev, match, None, "users_viewed_pdp", "sessions_viewed_pdp")


# --------------------------------------------------------------------------- market funnel

_MARKET_STAGES = {
    "view_item_list_users": "view_item_list",
    "view_item_users": "view_item",
    "add_to_cart_users": "add_to_cart",
    "purchase_users": "purchase",
}


def market_purchase_funnel(ev: DataFrame) -> DataFrame:
    """Per shard day and market (as stored): all users and users at each item stage.

    Only markets that are set and had at least one stage event that day appear.
    """
    name = F.col("event_name")
    per_user = (ev.select(F.col("shard_date").alias("date"),
                          param_str("market_id").alias("market_id"),
                          F.col("user_pseudo_id").alias("user"),
                          *[(name == F.lit(n)).alias(c) for c, n in _MARKET_STAGES.items()])
                  .filter(F.col("market_id").isNotNull())
                  .groupBy("date", "market_id", "user")
                  .agg(*[F.bool_or(c).alias(c) for c in _MARKET_STAGES]))
    user = F.col("user").isNotNull()
    any_stage = F.greatest(*[F.col(c) for c in _MARKET_STAGES])
    return (per_user.groupBy("date", "market_id")
            .agg(F.count("user").alias("total_users"),
                 *[F.count_if(user & F.col(c)).alias(c) for c in _MARKET_STAGES],
                 F.bool_or(any_stage).alias("_any"))
            .filter("_any").drop("_any"))


def market_funnel_rates(ev: DataFrame) -> DataFrame:
    """:func:`market_purchase_funnel` with each stage's share of the day's market users."""
    return with_rates(market_purchase_funnel(ev), "total_users", {
        "view_item_list_rate": "view_item_list_users",
        "view_item_rate": "view_item_users",
        "add_to_cart_rate": "add_to_cart_users",
        "purchase_rate": "purchase_users",
    })


# --------------------------------------------------------------------------- segments

def _segment_flags(path: Column, name: Column) -> dict[str, Column]:
    return {
        "seg_search": (name == "view_search_results") | path.contains("/search/"),
        "seg_pcp": path.rlike(rx(PCP_PATH)),
        "seg_product": path.rlike(rx(PRODUCT_PATH)) | path.contains("/Addons/"),
        "seg_cart": path.contains("/cart/"),
        "seg_account": path.contains("/my-account/"),
    }


def _segments_of(prefix: str = "seg_") -> dict[str, Column]:
    return {
        SEGMENT_NAMES[0]: F.lit(True),
        SEGMENT_NAMES[1]: F.col(f"{prefix}search"),
        SEGMENT_NAMES[2]: F.col(f"{prefix}pcp"),
        SEGMENT_NAMES[3]: F.col(f"{prefix}product"),
        SEGMENT_NAMES[4]: F.col(f"{prefix}cart"),
        SEGMENT_NAMES[5]: F.col(f"{prefix}account"),
    }


_SEG_FLAGS = ["seg_search", "seg_pcp", "seg_product", "seg_cart", "seg_account"]


def session_segments(ev: DataFrame, host: str | None = DEFAULT_HOST) -> DataFrame:
    """One row per (shard day, user, session key) on ``host`` and site segment visited."""
    e = ev if host is None else ev.filter(F.col("device.web_info.hostname") == F.lit(host))
    path = page_path(_url())
    flags = _segment_flags(path, F.col("event_name"))
    days = (e.select(F.col("shard_date").alias("date"),
                     F.col("user_pseudo_id"),
                     session_key().alias("session_id"),
                     *[c.alias(n) for n, c in flags.items()])
             .groupBy("date", "user_pseudo_id", "session_id")
             .agg(*[F.bool_or(n).alias(n) for n in flags]))
    return expand_segments(days, _segments_of()).drop(*_SEG_FLAGS)


_SEGMENT_EVENTS = ["page_view", "screen_view", "view_search_results", "add_to_cart", "view_cart",
                   "begin_checkout", "purchase", "view_item"]
_SEGMENT_DIMS = ["market_id", "priority_region", "line_of_business", "product_class", "super_class",
                 "item_sku", "page_title", "page_location"]
# Dimensions taken from items, with their item fields.
_ITEM_DIMS = {"item_sku": "item_id", "product_class": "item_category", "super_class": "item_variant",
              "line_of_business": "line_of_business"}


def segment_funnel(ev: DataFrame, host: str | None = DEFAULT_HOST) -> DataFrame:
    """Session funnel per day, market, region, product attributes, page and segment.

    Item attributes are first spread over (user, session key, base URL) as group
    maxima across the whole range, then every session-day takes the maximum of each
    dimension, so attributes of different items may be combined. Each session-day is
    counted in every segment it visited.
    """
    e = ev.filter(F.col("event_name").isin(_SEGMENT_EVENTS))
    if host is not None:
        e = e.filter(F.col("device.web_info.hostname") == F.lit(host))
    url = _url()
    name = F.col("event_name")
    user = F.col("user_pseudo_id")
    # Without a user there is no session key, whatever the session number.
    sid = F.when(user.isNotNull(), param_int("ga_session_id"))
    day = F.col("shard_date")
    # One column that is never NULL, so that grouping and joining by it share a shuffle.
    visit = F.struct(day.alias("date"), user.alias("user"), sid.alias("sid")).alias("visit")
    flags = ["atc", "checkout", "purchase", *_SEG_FLAGS]
    visits = (e.select(visit, url.alias("page_location"), *[param_str(c).alias(c) for c in ["page_title", "market_id", "priority_region"]],
                       (name == "add_to_cart").alias("atc"), (name == "begin_checkout").alias("checkout"),
                       valid_transaction().isNotNull().alias("purchase"),
                       *[c.alias(n) for n, c in _segment_flags(page_path(url), name).items()])
               .groupBy("visit").agg(*[F.max(c).alias(c) for c in _SEGMENT_DIMS if c not in _ITEM_DIMS],
                                     *[F.bool_or(c).alias(c) for c in flags]))
    rows = item_rows(e.select(day.alias("date"), user.alias("user"), sid.alias("sid"), base_url(url).alias("base"), "items"),
                     list(_ITEM_DIMS.values()), keep_empty=True)
    # Items of any day count on each day of the session that has their page.
    item_max = (rows.groupBy("user", "sid", "base")
                    .agg(F.collect_set("date").alias("dates"), *[F.max(field).alias(c) for c, field in _ITEM_DIMS.items()])
                    .filter(F.coalesce(*_ITEM_DIMS).isNotNull())
                    .withColumn("date", F.explode("dates"))
                    .groupBy(F.struct("date", "user", "sid").alias("visit")).agg(*[F.max(c).alias(c) for c in _ITEM_DIMS]))
    sessions = null_safe_join(visits, item_max, ["visit"], "left").fillna(NOT_SET, subset=_SEGMENT_DIMS)
    return _count_segments(sessions)


def _count_segments(sessions: DataFrame) -> DataFrame:
    """Users and sessions per dimensions and segment, from one row per session-day.

    Segments stay side by side until the rows are counted, so no row is sent once per segment.
    """
    segments = _segments_of()
    steps = {"total_users": F.lit(True), "atc_users": F.col("atc"), "checkout_users": F.col("checkout"), "purchase_users": F.col("purchase")}
    measures = ["total_users", "sessions", "atc_users", "checkout_users", "purchase_users"]

    def bits(of: list[Column]) -> Column:
        """Each session-day's segments, and in which of them it took the steps, as one number."""
        return reduce(Column.__add__, [F.when(inside & step, F.lit(1 << (i * len(steps) + k))).otherwise(F.lit(0))
                                       for i, inside in enumerate(segments.values()) for k, step in enumerate(of)]).cast("long")

    def has(segment: int, step: int) -> Column:
        return F.col("bits").bitwiseAND(F.lit(1 << (segment * len(steps) + step))) != 0

    user = F.struct(F.lit(False).alias("is_session"), F.col("visit.user").alias("id"), bits(list(steps.values())).alias("bits"))
    session = F.struct(F.lit(True).alias("is_session"), session_key(user="visit.user", session_id=F.col("visit.sid")).alias("id"),
                       bits([F.lit(True)]).alias("bits"))
    dims = ["date", *_SEGMENT_DIMS]
    once = (sessions.select("visit.date", *_SEGMENT_DIMS, F.inline(F.array(user, session)))
                    .groupBy(*dims, "is_session", "id").agg(F.bit_or("bits").alias("bits")))
    known_user, known_session = (F.col("id").isNotNull() & c for c in (~F.col("is_session"), F.col("is_session")))
    counts = []
    for i in range(len(segments)):
        counts.append(F.bool_or(has(i, 0)).alias(f"in_{i}"))
        counts += [F.count_if((known_session & has(i, 0)) if m == "sessions" else (known_user & has(i, list(steps).index(m)))).alias(f"{m}_{i}")
                   for m in measures]
    counted = once.groupBy(*dims).agg(*counts)
    tagged = expand_segments(counted, {segment: F.col(f"in_{i}") for i, segment in enumerate(segments)})
    place = F.array_position(F.array(*map(F.lit, segments)), F.col("Segment")).cast("int")
    return tagged.select("date", "market_id", "priority_region", "line_of_business", "product_class", "super_class", "item_sku",
                         "Segment", "page_title", "page_location",
                         *[F.element_at(F.array(*[F.col(f"{m}_{i}") for i in range(len(segments))]), place).alias(m) for m in measures])


# --------------------------------------------------------------------------- registration

REGISTRATION_START = ["pageview"]
REGISTRATION_DONE = ["registration complete", "registration_complete"]


def registration_funnel(ev: DataFrame) -> DataFrame:
    """Per shard day: users starting and finishing registration, finishers who bought
    that day, and the day's purchase revenue of starters and of finishers.

    Steps are trimmed and lower-cased. Finishers need not be starters, and the order
    of events within the day does not matter. Revenue is summed as an exact decimal
    and rounded half away from zero to cents.
    """
    e = (ev.filter(F.col("event_name").isin("registration_step", "purchase")
                   & F.col("user_pseudo_id").isNotNull()))
    step = F.when(F.col("event_name") == "registration_step",
                  F.lower(trim_space(param_str("registration_step"))))
    revenue = F.col("ecommerce.purchase_revenue")
    per_user = (e.select(F.col("shard_date").alias("event_date"), "user_pseudo_id",
                         step.alias("step"), revenue.alias("revenue"))
                 .groupBy("event_date", "user_pseudo_id")
                 .agg(F.sum(F.coalesce(_money(F.col("revenue")), F.lit(0))).alias("revenue"),
                      F.coalesce(F.bool_or(F.col("step").isin(REGISTRATION_START)), F.lit(False)).alias("started"),
                      F.coalesce(F.bool_or(F.col("step").isin(REGISTRATION_DONE)), F.lit(False)).alias("finished"),
                      F.coalesce(F.bool_or(F.col("revenue") > 0), F.lit(False)).alias("bought")))
    zero = F.lit(0).cast("decimal(38,9)")
    return per_user.groupBy("event_date").agg(
        F.count_if("started").alias("users_started"),
        F.round(F.sum(F.when(F.col("started"), F.col("revenue")).otherwise(zero)), 2)
         .cast("double").alias("revenue_pool_starters"),
        F.count_if("finished").alias("users_registered"),
        F.count_if(F.col("finished") & F.col("bought")).alias("users_converted_same_day"),
        F.round(F.sum(F.when(F.col("finished"), F.col("revenue")).otherwise(zero)), 2)
         .cast("double").alias("revenue_from_registrations"),
    )


# --------------------------------------------------------------------------- revenue per user

def revenue_per_user(ev: DataFrame) -> DataFrame:
    """Per shard day, market and site-search segment: users, active and paying users,
    revenue, ARPU (revenue per active user) and ARPPU (revenue per paying user).

    A user-day's market is its greatest market id ('N/A' if none); revenue is the
    double slot of the ``value`` parameter on purchase events. Events without a user
    form one group whose revenue counts in the totals but not among users.
    """
    name = F.col("event_name")
    per_user = (ev.select(
                    F.col("shard_date").alias("event_date"), "user_pseudo_id",
                    param_str("market_id").alias("market_id"),
                    F.when(name == "purchase", _money(param_double("value")))
                     .otherwise(F.lit(0).cast("decimal(38,9)")).alias("revenue"),
                    name.isin("user_engagement", "session_start").alias("active"),
                    (name == "view_search_results").alias("searched"))
                .groupBy("event_date", "user_pseudo_id")
                .agg(F.coalesce(F.max("market_id"), F.lit("N/A")).alias("market_id"),
                     F.sum("revenue").alias("revenue"),
                     F.bool_or("active").alias("active"),
                     F.bool_or("searched").alias("searched")))
    seg = F.when(F.col("searched"), F.lit("Did Site Search")).otherwise(F.lit("Did Not Site Search"))
    user = F.col("user_pseudo_id").isNotNull()
    totals = (per_user.withColumn("site_search_segment", seg)
              .groupBy("event_date", "market_id", "site_search_segment")
              .agg(F.count("user_pseudo_id").alias("total_users"),
                   F.count_if(user & F.col("active")).alias("active_users"),
                   F.count_if(user & (F.col("revenue") > 0)).alias("paying_users"),
                   F.sum("revenue").cast("double").alias("total_revenue")))
    return with_rates(totals, "active_users", {"ARPU": "total_revenue"}).transform(
        lambda d: d.withColumn("ARPPU", F.try_divide(F.col("total_revenue"), F.col("paying_users").cast("double"))))


# --------------------------------------------------------------------------- session funnels

def session_attributes(ev: DataFrame) -> DataFrame:
    """Rows of sessions with both a user and a session number, keyed by both.

    Adds ``ga_session_id`` and keeps the columns needed by session reports.
    """
    return (ev.withColumn("ga_session_id", param_int("ga_session_id"))
              .filter(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()))


def _session_start_market(rows: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Per session: start day (event day of the earliest row), greatest market, and which flags some row has."""
    # Grouping may sort its rows, so they carry single values, not the nested columns.
    rows = rows.select("user_pseudo_id", "ga_session_id", "event_timestamp", "event_date", param_str("market_id").alias("market_id"),
                       *[c.alias(name) for name, c in flags.items()])
    return (rows.groupBy("user_pseudo_id", "ga_session_id")
            .agg(F.min(F.struct("event_timestamp", "event_date")).alias("_first"),
                 F.max("market_id").alias("market_id"),
                 *[F.bool_or(name).alias(name) for name in flags])
            .withColumn("start_date", event_day(F.col("_first.event_date")))
            .drop("_first"))


ORDERED_STEPS = ["view_item", "add_to_cart", "begin_checkout", "purchase"]


def ordered_checkout_funnel(ev: DataFrame) -> DataFrame:
    """Sessions passing view_item, add_to_cart, begin_checkout and purchase in strictly
    increasing time, per session start day and market.

    Reaching step k is decided greedily: the earliest event of each step after the
    time reached at the step before. Each step is a join of that step's events with
    one row per session, so no session is ever gathered into one task.
    """
    rows = session_attributes(ev)
    key = ["user_pseudo_id", "ga_session_id"]
    sessions = _session_start_market(rows, {})
    steps = rows.filter(F.col("event_name").isin(ORDERED_STEPS)).select(*key, "event_name", "event_timestamp")
    reached = [steps.filter(F.col("event_name") == ORDERED_STEPS[0])
               .groupBy(*key).agg(F.min("event_timestamp").alias("t1"))]
    for k, step in enumerate(ORDERED_STEPS[1:], start=2):
        prev = reached[-1].withColumnRenamed(f"t{k - 1}", "_prev")
        reached.append(steps.filter(F.col("event_name") == step).select(*key, "event_timestamp")
                       .join(prev, key)
                       .filter(F.col("event_timestamp") > F.col("_prev"))
                       .groupBy(*key).agg(F.min("event_timestamp").alias(f"t{k}")))
    out = sessions
    for t in reached:
        out = out.join(t, key, "left")
    return (out.groupBy("start_date", "market_id")
            .agg(F.count("*").alias("sessions"),
                 F.count("t1").alias("reached_view_item"),
                 F.count("t2").alias("reached_add_to_cart"),
                 F.count("t3").alias("reached_begin_checkout"),
                 F.count("t4").alias("reached_purchase")))


def cart_abandonment(ev: DataFrame) -> DataFrame:
    """Cart sessions without a usable transaction, per session start day and market."""
    rows = session_attributes(ev)
    sessions = _session_start_market(rows, {"cart": F.col("event_name") == "add_to_cart", "converted": valid_transaction().isNotNull()})
    out = (sessions.filter("cart").groupBy("start_date", "market_id")
           .agg(F.count("*").alias("cart_sessions"),
                F.count_if(~F.col("converted")).alias("abandoned_sessions")))
    return with_rates(out, "cart_sessions", {"abandonment_rate": "abandoned_sessions"})
