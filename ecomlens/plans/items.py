"""Add-to-cart attribution and item reports.

Item reports explode the item array (``item_rows``) after projecting only the event
columns they need, so the generator copies narrow rows. Sources of an add-to-cart
come from the item's own ``add_to_cart_type`` parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import event_day, has_param_key, param_int, param_str, session_key, trim_space
from ecomlens.operators import item_rows, normalize_rollup
from ecomlens.operators.marks import marked

# Add-to-cart sources accepted after lower-casing (no trimming).
CART_SOURCES = ["pdp", "quick_order", "my_account_orders", "search", "my_account_lists", "pcp",
                "pdp_related", "cms_product_carousel", "product_recommendations"]
# Add-to-cart sources accepted as stored by the engagement report (case-sensitive).
ENGAGEMENT_SOURCES = ["PDP", "Search", "my_account_orders", "pcp", "my_account_lists", "quick_order",
                      "pdp_related", "cms_product_carousel", "product_recommendations"]
INFO_LINK_CLASS = "info-link"

_ITEM_KEYS = ["date", "market_id", "item_name", "item_category", "add_to_cart_type"]


def _day_market(ev: DataFrame) -> list:
    return [event_day().alias("date"), param_str("market_id").alias("market_id")]


def cart_adds_by_page(ev: DataFrame) -> DataFrame:
    """Sessions adding to cart on each page URL, beside the sessions that viewed that
    URL (page_view or view_item, in any market) on the same day and host.

    Host and URL are trimmed and lower-cased; events without a session number are
    dropped. The viewer count repeats on every market row of the page.
    """
    rows = (ev.filter(F.col("event_name").isin("page_view", "view_item", "add_to_cart"))
              .withColumn("_sid", param_int("ga_session_id"))
              .filter(F.col("_sid").isNotNull())
              .select(*_day_market(ev),
                      F.lower(trim_space(F.col("device.web_info.hostname"))).alias("hostname"),
                      F.lower(trim_space(param_str("page_location"))).alias("page_location"),
                      session_key(session_id=F.col("_sid")).alias("S"),
                      "event_name"))
    adds = (rows.filter(F.col("event_name") == "add_to_cart")
                .groupBy("date", "market_id", "hostname", "page_location")
                .agg(F.count_distinct("S").alias("sessions_with_add_to_cart")))
    # Views of pages that nothing was added from that day have no row to stand beside.
    views = (marked(rows.filter(F.col("event_name") != "add_to_cart"), adds, ["date", "hostname", "page_location"])
                 .filter("marked")
                 .groupBy("date", "hostname", "page_location")
                 .agg(F.count_distinct("S").alias("sessions_on_page")))
    joined = adds.join(views, (adds["date"] == views["date"]) & (adds["hostname"] == views["hostname"])
                       & (adds["page_location"] == views["page_location"]), "left")
    return joined.select(adds["date"], adds["market_id"], adds["hostname"], views["sessions_on_page"],
                         adds["sessions_with_add_to_cart"], adds["page_location"])


def item_view_cart_sessions(ev: DataFrame) -> DataFrame:
    """Per day, market, item and source: sessions that added and sessions that viewed it.

    The session key here is ``user:session``. Views normally carry no source and form
    the NULL-source row.
    """
    e = (ev.filter(F.col("event_name").isin("add_to_cart", "view_item"))
           .withColumn("_sid", param_int("ga_session_id"))
           .filter(F.col("_sid").isNotNull())
           .select(*_day_market(ev), session_key(":", session_id=F.col("_sid")).alias("S"),
                   "event_name", "items"))
    rows = item_rows(e, ["item_name", "item_category", "add_to_cart_type"])
    name = F.col("event_name")
    return (rows.groupBy(*_ITEM_KEYS)
            .agg(F.count_distinct(F.when(name == "add_to_cart", F.col("S"))).alias("sessions_add_to_cart"),
                 F.count_distinct(F.when(name == "view_item", F.col("S"))).alias("sessions_view_item")))


def item_cart_volume(ev: DataFrame) -> DataFrame:
    """Per day, market, item and source: units and item rows over every event with items.

    Despite the column names every event name counts, and repeated rows count again.
    """
    rows = item_rows(ev.select(*_day_market(ev), "items"),
                     ["item_name", "item_category", "add_to_cart_type", "quantity"])
    return (rows.groupBy(*_ITEM_KEYS)
            .agg(F.sum("quantity").alias("item_add_to_cart"),
                 F.count("*").alias("add_to_cart_events")))


def item_cart_source_sessions(ev: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Sessions adding each item per day, market and allowed source, each session once.

    The source is lower-cased but not trimmed; a NULL session key counts as one value.
    """
    allowed = CART_SOURCES if sources is None else sources
    e = ev.filter(F.col("event_name") == "add_to_cart").select(
        *_day_market(ev), session_key().alias("S"), "items")
    rows = (item_rows(e, ["item_category", "item_name", "add_to_cart_type"])
            .withColumn("add_to_cart_type", F.lower("add_to_cart_type"))
            .filter(F.col("add_to_cart_type").isin(allowed)))
    keys = ["date", "market_id", "item_category", "item_name", "add_to_cart_type"]
    return (rows.select(*keys, "S").distinct()
            .groupBy(*keys).agg(F.count("*").alias("sessions_add_to_cart")))


def item_view_rows(ev: DataFrame) -> DataFrame:
    """One row per item of each item-view event (one NULL-item row for an empty array)."""
    e = ev.filter(F.col("event_name") == "view_item").select(
        *_day_market(ev), session_key().alias("session_id"), "items")
    return item_rows(e, ["item_name", "item_category"], keep_empty=True)


def item_cart_source_rows(ev: DataFrame) -> DataFrame:
    """One row per item, of any event, carrying a name, a category and a source."""
    e = ev.select(event_day().alias("date"), session_key().alias("session_id"), "items")
    return (item_rows(e, ["add_to_cart_type", "item_name", "item_category"])
            .dropna(subset=["item_name", "item_category", "add_to_cart_type"]))


def item_totals(ev: DataFrame) -> DataFrame:
    """Per day, market, category and item: sessions viewing it, sessions buying it and
    its purchase revenue (price times quantity)."""
    e = ev.filter(F.col("event_name").isin("view_item", "purchase")).select(
        *_day_market(ev), session_key().alias("S"), "event_name", "items")
    rows = item_rows(e, ["item_category", "item_name", "price", "quantity"])
    name = F.col("event_name")
    line = F.col("price").cast("decimal(38,9)") * F.col("quantity").cast("decimal(38,0)")
    return (rows.groupBy("date", "market_id", "item_category", "item_name")
            .agg(F.count_distinct(F.when(name == "view_item", F.col("S"))).alias("view_item_sessions"),
                 F.count_distinct(F.when(name == "purchase", F.col("S"))).alias("sessions_purchase"),
                 F.coalesce(F.sum(F.when(name == "purchase", line)), F.lit(0)).cast("double").alias("item_revenue")))


def item_source_performance(item_totals_df: DataFrame, source_sessions_df: DataFrame) -> DataFrame:
    """Item totals beside the add-to-cart sessions of each source, after cleaning keys.

    Both inputs get trimmed, upper-cased market, category and name (the source is
    trimmed and lower-cased) and are re-summed. Totals repeat on every source row of an
    item, so summing them over sources overcounts; source rows without totals are lost.
    """
    up = {c: F.upper(trim_space(c)) for c in ["market_id", "item_category", "item_name"]}
    keys = {"date": F.col("date"), **up}
    a = normalize_rollup(source_sessions_df,
                         {**keys, "add_to_cart_type": F.lower(trim_space("add_to_cart_type"))},
                         ["sessions_add_to_cart"])
    b = normalize_rollup(item_totals_df, keys, ["view_item_sessions", "sessions_purchase", "item_revenue"])
    cond = [b[k] == a[k] for k in keys]
    j = b.join(a, cond, "left")
    return j.select(b["date"], b["market_id"], a["add_to_cart_type"], b["item_category"], b["item_name"],
                    b["view_item_sessions"],
                    F.coalesce(a["sessions_add_to_cart"], F.lit(0)).cast("bigint").alias("sessions_add_to_cart"),
                    b["sessions_purchase"], b["item_revenue"].cast("double").alias("item_revenue"))


def link_interactions(ev: DataFrame) -> DataFrame:
    """One row per event with a ``link_classes`` parameter: day, session and link class."""
    return (ev.filter(has_param_key("link_classes"))
              .select(event_day().alias("date"), session_key().alias("session_id"),
                      param_str("link_classes").alias("link_classes")))


# Width of the time buckets that split a session when looking for each event's successor.
DWELL_BUCKET_MICROS = 3_600_000_000


def next_event_times(ev: DataFrame) -> DataFrame:
    """For each distinct (session key, timestamp): the session's next greater timestamp.

    A session is split into hourly buckets; the successor is found inside the bucket
    with a window, and at a bucket's last timestamp it is the next bucket's first. No
    window partition holds more than one hour of one session, so a session with a
    huge number of events never lands in a single task.
    """
    ts = (ev.select(session_key().alias("session_id"), "event_timestamp")
            .filter(F.col("session_id").isNotNull())
            .distinct()
            .withColumn("_bucket", F.floor(F.col("event_timestamp") / F.lit(DWELL_BUCKET_MICROS))))
    within = Window.partitionBy("session_id", "_bucket").orderBy("event_timestamp")
    ts = ts.withColumn("_next_in", F.lead("event_timestamp").over(within))
    buckets = ts.groupBy("session_id", "_bucket").agg(F.min("event_timestamp").alias("_first"))
    following = Window.partitionBy("session_id").orderBy("_bucket")
    buckets = buckets.withColumn("_next_bucket_first", F.lead("_first").over(following)).drop("_first")
    return (ts.join(buckets, ["session_id", "_bucket"])
              .select("session_id", "event_timestamp",
                      F.coalesce("_next_in", "_next_bucket_first").alias("next_ts")))


def view_dwell(ev: DataFrame) -> DataFrame:
    """Each item-view event of a session with its dwell: whole seconds to the session's
    next later event of any name (NULL when it is the last)."""
    nxt = next_event_times(ev)
    views = (ev.filter(F.col("event_name") == "view_item")
               .select(event_day().alias("date"), session_key().alias("session_id"), "event_timestamp", "items")
               .filter(F.col("session_id").isNotNull()))
    return (views.join(nxt, ["session_id", "event_timestamp"], "left")
                 .withColumn("dwell", F.floor((F.col("next_ts") - F.col("event_timestamp")) / F.lit(1_000_000))
                             .cast("bigint"))
                 .drop("next_ts"))


def item_dwell(ev: DataFrame) -> DataFrame:
    """Seconds after each item view until the session's next event, summed per day,
    session and item."""
    rows = item_rows(view_dwell(ev), ["item_name", "item_category"])
    return (rows.groupBy("date", "session_id", "item_name", "item_category")
            .agg(F.sum("dwell").alias("duration_seconds")))


def item_engagement(views: DataFrame, durations: DataFrame, interactions: DataFrame, cart_rows: DataFrame,
                    sources: list[str] | None = None, link_class: str = INFO_LINK_CLASS,
                    min_seconds: int = 10, min_clicks: int = 2) -> DataFrame:
    """Each item view with its dwell, the session-day's clicks on ``link_class`` and
    its add-to-cart source; flagged 1 when dwell and clicks reach both thresholds.

    Views join every dwell row and every allowed cart row with equal day, session,
    item name and category (NULL matches nothing), so duplicates multiply.
    """
    allowed = ENGAGEMENT_SOURCES if sources is None else sources
    keys = ["date", "session_id", "item_name", "item_category"]
    clicks = (interactions.filter(F.col("link_classes") == F.lit(link_class))
              .groupBy("date", "session_id").agg(F.count("*").alias("info_link_clicks")))
    carts = cart_rows.filter(F.col("add_to_cart_type").isin(allowed)).select(*keys, "add_to_cart_type")
    v = views.alias("v")
    d = durations.select(*keys, "duration_seconds").alias("d")
    c = carts.alias("c")
    k = clicks.alias("k")
    on = lambda other: [F.col(f"v.{x}") == F.col(f"{other}.{x}") for x in keys]
    j = (v.join(d, on("d"), "left").join(c, on("c"), "left")
          .join(k, [F.col("v.date") == F.col("k.date"), F.col("v.session_id") == F.col("k.session_id")], "left"))
    clicks_col = F.coalesce(F.col("k.info_link_clicks"), F.lit(0)).cast("bigint")
    dur = F.col("d.duration_seconds")
    return j.select(F.col("v.date").alias("date"), F.col("v.market_id").alias("market_id"),
                    F.col("v.item_name").alias("item_name"), F.col("v.item_category").alias("item_category"),
                    F.col("c.add_to_cart_type").alias("add_to_cart_type"),
                    dur.alias("duration_seconds"), clicks_col.alias("info_link_clicks"),
                    F.when((dur >= min_seconds) & (clicks_col >= min_clicks), F.lit(1)).otherwise(F.lit(0))
                     .cast("bigint").alias("passed_filters_flag"))


def atc_source_share(ev: DataFrame) -> DataFrame:
    """Daily share of add-to-cart item rows by cleaned (trimmed, lower-cased) source."""
    e = ev.filter(F.col("event_name") == "add_to_cart").select(event_day().alias("date"), "items")
    rows = (item_rows(e, ["add_to_cart_type", "quantity"])
            .withColumn("source", F.lower(trim_space("add_to_cart_type"))))
    per = rows.groupBy("date", "source").agg(F.count("*").alias("item_rows"), F.sum("quantity").alias("units"))
    day_total = per.groupBy("date").agg(F.sum("item_rows").alias("_day_rows"))
    return (per.join(day_total, "date")
               .withColumn("share", F.col("item_rows").cast("double") / F.col("_day_rows").cast("double"))
               .drop("_day_rows"))


def top_items_by_cart_sessions(ev: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` items added to cart in the most sessions (ties by item id)."""
    e = ev.filter(F.col("event_name") == "add_to_cart").select(
        event_day().alias("date"), session_key().alias("S"), "items")
    per = (item_rows(e, ["item_id"]).filter(F.col("item_id").isNotNull())
           .groupBy("date", "item_id").agg(F.count_distinct("S").alias("cart_sessions"))
           .filter(F.col("cart_sessions") > 0))
    w = Window.partitionBy("date").orderBy(F.col("cart_sessions").desc(), F.col("item_id").asc())
    return (per.withColumn("item_rank", F.row_number().over(w))
               .filter(F.col("item_rank") <= k)
               .select("date", F.col("item_rank").cast("int"), "item_id", "cart_sessions"))


def item_coview_pairs(ev: DataFrame, min_sessions: int = 2, salt_buckets: int = 32,
                      hot_items: int = 1_000) -> DataFrame:
    """Pairs of items viewed in the same session, with the number of sessions viewing both.

    Items viewed in fewer than ``min_sessions`` sessions cannot be in a reported pair
    and are dropped before pairing. Pairing is a self-join on the session. Sessions
    with more than ``hot_items`` distinct items are salted: their left rows are spread
    over ``salt_buckets`` keys by item and only their right rows are replicated, so
    one huge session is paired by many tasks while ordinary sessions are not copied.
    Pair counts are combined map-side before the final shuffle.
    """
    key = ["user_pseudo_id", "ga_session_id"]
    e = (ev.filter(F.col("event_name") == "view_item")
           .withColumn("ga_session_id", param_int("ga_session_id"))
           .filter(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
           .select(*key, "items"))
    seen = (item_rows(e, ["item_id"]).filter(F.col("item_id").isNotNull())
            .select(*key, "item_id").distinct())
    support = seen.groupBy("item_id").agg(F.count("*").alias("_n")).filter(F.col("_n") >= min_sessions)
    seen = seen.join(support.select("item_id"), "item_id", "left_semi")
    width = (seen.groupBy(*key).agg(F.count("*").alias("_items"))
                 .select(*key, F.when(F.col("_items") > hot_items, F.lit(salt_buckets))
                                .otherwise(F.lit(1)).alias("_width")))
    seen = seen.join(width, key)
    left = seen.select(*key, F.col("item_id").alias("item_a"),
                       F.pmod(F.xxhash64("item_id"), F.col("_width")).alias("_salt"))
    right = seen.select(*key, F.col("item_id").alias("item_b"),
                        F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("_salt"))
    pairs = (left.join(right, [*key, "_salt"])
                 .filter(F.col("item_a") < F.col("item_b")))
    return (pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("sessions"))
                 .filter(F.col("sessions") >= min_sessions))


def item_cart_removals(ev: DataFrame) -> DataFrame:
    """Per day, market (as stored), item name and category: units and sessions that added
    the item to the cart beside units and sessions that removed it, and the share of
    added units that were removed (NULL when nothing was added).

    Only add_to_cart and remove_from_cart events count, one row per element of their
    item arrays with a non-NULL item name; NULL quantities add nothing. Sessions are
    user and session number (both set); repeated rows add units again but not sessions.
    """
    name = F.col("event_name")
    rows = item_rows(ev.filter(name.isin("add_to_cart", "remove_from_cart"))
                       .select(*_day_market(ev), session_key().alias("S"),
                               (name == "add_to_cart").alias("_add"), "items"),
                     ["item_name", "item_category", "quantity"])
    added, removed = F.col("_add"), ~F.col("_add")
    counts = (rows.filter(F.col("item_name").isNotNull())
                  .groupBy("date", "market_id", "item_name", "item_category")
                  .agg(F.coalesce(F.sum(F.when(added, F.col("quantity"))), F.lit(0)).alias("units_added"),
                       F.coalesce(F.sum(F.when(removed, F.col("quantity"))), F.lit(0)).alias("units_removed"),
                       F.count_distinct(F.when(added, F.col("S"))).alias("sessions_adding"),
                       F.count_distinct(F.when(removed, F.col("S"))).alias("sessions_removing")))
    return counts.withColumn("removal_rate",
                             F.try_divide(F.col("units_removed").cast("double"), F.col("units_added")))
