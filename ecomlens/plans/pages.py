"""Page taxonomy and page performance.

Product fields live on item events (view_item, add_to_cart) while page views carry
the URL. Page views are enriched with the maxima of item fields over the same user,
session number and base URL, then counted per page and classified by brand and
category. Classification depends on the URL alone, so it is applied after the
aggregation, once per output group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import base_url, event_day, param_int, param_str, session_key
from ecomlens.operators import classify_urls, item_rows, null_safe_join
from ecomlens.operators.marks import marked
from ecomlens.operators.taxonomy import NON_CATEGORY_PAGE, OTHER, OTHER_CATEGORY, slug_column, with_brand

_PAGE_EVENTS = ["page_view", "screen_view"]
_ENRICH_EVENTS = ["page_view", "screen_view", "view_item", "add_to_cart"]
_PRODUCT_FIELDS = ["item_sku", "item_sku_param", "product_class", "super_class", "line_of_business"]


def classify_page_urls(ev: DataFrame, brand_rules: DataFrame, category_slugs: DataFrame) -> DataFrame:
    """Each distinct page URL with its brand, category label, division and page type."""
    urls = (ev.select(param_str("page_location").alias("page_location"))
              .filter(F.col("page_location").isNotNull()).distinct())
    return classify_urls(urls, "page_location", brand_rules, category_slugs).select(
        "page_location", "PDP_Brand", "category_lookup", "master_category", "page_type")


def enriched_page_views(ev: DataFrame) -> DataFrame:
    """Page and screen views with product fields spread from item events of the same
    user, session number and base URL (NULLs equal), across all days in range.

    Fields of different items may mix, since each is its own maximum.
    """
    e = ev.filter(F.col("event_name").isin(_ENRICH_EVENTS))
    url = param_str("page_location")
    e = e.select(
        event_day().alias("date"), "user_pseudo_id",
        param_int("ga_session_id").alias("_sid"),
        "event_timestamp", "event_name",
        param_str("market_id").alias("market_id"),
        param_str("priority_region").alias("priority_region"),
        url.alias("page_location"),
        param_str("page_title").alias("page_title"),
        base_url(url).alias("_base"),
        "items")
    rows = (item_rows(e, ["item_id", "item_sku", "item_category", "item_variant", "line_of_business"],
                      keep_empty=True)
            .select(*[c for c in e.columns if c != "items"],
                    F.col("item_id").alias("item_sku"),
                    F.col("item_sku").cast("string").alias("item_sku_param"),
                    F.col("item_category").alias("product_class"),
                    F.col("item_variant").alias("super_class"),
                    "line_of_business"))
    keys = ["user_pseudo_id", "_sid", "_base"]
    # Most rows have no product and need not be sent to find that out.
    maxima = rows.filter(F.coalesce(*_PRODUCT_FIELDS).isNotNull()).groupBy(*keys).agg(*[F.max(c).alias(c) for c in _PRODUCT_FIELDS])
    pages = rows.filter(F.col("event_name").isin(_PAGE_EVENTS)).drop(*_PRODUCT_FIELDS)
    # Views of pages without products stay in the task that reads them.
    pages = marked(pages, maxima, keys)
    out = (null_safe_join(pages.filter("marked"), maxima, keys, "left")
           .unionByName(pages.filter("not marked"), allowMissingColumns=True))
    return out.select("date", "user_pseudo_id", session_key(session_id=F.col("_sid")).alias("session_id"), "event_timestamp", "market_id",
                      "priority_region", "page_location", "page_title", *_PRODUCT_FIELDS)


def cart_sessions(ev: DataFrame) -> DataFrame:
    """Distinct session keys with an add_to_cart event anywhere in the range."""
    return (ev.filter(F.col("event_name") == "add_to_cart")
              .select(session_key().alias("session_id"))
              .filter(F.col("session_id").isNotNull()).distinct()
              .withColumn("_cart", F.lit(True)))


def _page_view_key() -> F.Column:
    return F.concat(F.col("user_pseudo_id"), F.col("event_timestamp").cast("string"))


_PAGE_DIMS = ["date", "market_id", "priority_region", "line_of_business", "item_sku", "product_class",
              "super_class", "page_location", "page_title"]
_PAGE_OUT = ["date", "market_id", "priority_region", "line_of_business", "item_sku", "product_class",
             "super_class", "PDP_Brand", "category_lookup", "master_category", "page_type", "page_location",
             "page_title"]


def page_performance(ev: DataFrame, brand_rules: DataFrame, category_slugs: DataFrame,
                     sku_from: str = "item_id") -> DataFrame:
    """Sessions, page views and add-to-cart sessions per page and product attributes.

    ``sku_from`` selects the product identifier: ``item_id`` or ``item_sku_param``
    (the integer ``item_sku`` item parameter). A page view is a distinct user and
    timestamp; an add-to-cart session added anywhere in the range.
    """
    sku_col = {"item_id": "item_sku", "item_sku_param": "item_sku_param"}[sku_from]
    pv = enriched_page_views(ev).withColumn("item_sku", F.col(sku_col)).drop("item_sku_param")
    # Session keys end with a digit, so these stand-ins meet none; they spread the views without a session over all tasks.
    no_session = F.concat(F.xxhash64("user_pseudo_id", "event_timestamp", "page_location").cast("string"), F.lit("-"))
    views = pv.select(*_PAGE_DIMS, F.coalesce("session_id", no_session).alias("session_id"), _page_view_key().alias("view"))
    flagged = views.join(cart_sessions(ev), "session_id", "left")
    # The join has brought each session together: one of its rows per page counts it, so only views are left to be told apart.
    first = F.row_number().over(Window.partitionBy("session_id", *_PAGE_DIMS).orderBy("view")) == 1
    counts = flagged.select(*_PAGE_DIMS, "view", (first & ~F.col("session_id").endswith("-")).alias("session"), (first & F.col("_cart")).alias("cart"))
    agg = (counts.groupBy(*_PAGE_DIMS, "view").agg(F.count_if("session").alias("sessions"), F.count_if("cart").alias("carts"))
                 .groupBy(*_PAGE_DIMS)
                 .agg(F.sum("sessions").alias("total_sessions_on_page"),
                      F.count("view").alias("total_page_views"),
                      F.sum("carts").alias("sessions_that_added_to_cart")))
    return (classify_urls(agg, "page_location", brand_rules, category_slugs)
            .select(*_PAGE_OUT, "total_sessions_on_page", "total_page_views", "sessions_that_added_to_cart"))


def page_performance_by_sku_param(ev: DataFrame, brand_rules: DataFrame, category_slugs: DataFrame) -> DataFrame:
    """:func:`page_performance` with the product identified by the ``item_sku`` parameter."""
    return page_performance(ev, brand_rules, category_slugs, sku_from="item_sku_param")


def _page_rows(ev: DataFrame) -> DataFrame:
    return (ev.filter(F.col("event_name").isin(_PAGE_EVENTS))
              .select(event_day().alias("date"), "user_pseudo_id", "event_timestamp",
                      session_key().alias("session_id"), param_str("page_location").alias("url")))


def _page_counts(rows: DataFrame, ev: DataFrame, dims: list[str]) -> DataFrame:
    sid = F.col("session_id")
    return (rows.join(cart_sessions(ev), "session_id", "left")
                .groupBy("date", *dims)
                .agg(F.count_distinct(_page_view_key()).alias("page_views"),
                     F.count_distinct(sid).alias("sessions"),
                     F.count_distinct(F.when(F.col("_cart"), sid)).alias("cart_sessions")))


def brand_daily_performance(ev: DataFrame, brand_rules: DataFrame) -> DataFrame:
    """Per day and brand of the viewed page: page views, sessions and cart sessions.

    Each distinct URL is matched with the rules once; a NULL URL has a NULL brand.
    """
    return _page_counts(with_brand(_page_rows(ev), "url", brand_rules), ev, ["PDP_Brand"])


def category_daily_performance(ev: DataFrame, category_slugs: DataFrame) -> DataFrame:
    """Per day, division and category label of the viewed page: page views, sessions
    and cart sessions."""
    lookup = category_slugs.select(F.col("slug").alias("_slug"), F.col("category_label").alias("_label"),
                                   F.col("master_category").alias("_master"))
    rows = _page_rows(ev).withColumn("_slug_key", slug_column(F.col("url")))
    rows = rows.join(lookup, rows["_slug_key"] == lookup["_slug"], "left")
    in_cat = F.coalesce(F.col("url").contains("/categories/"), F.lit(False))
    rows = rows.withColumns({
        "master_category": F.when(~in_cat, F.lit(NON_CATEGORY_PAGE))
                            .otherwise(F.coalesce(F.col("_master"), F.lit(OTHER_CATEGORY))),
        "category_lookup": F.when(~in_cat, F.lit(OTHER)).otherwise(F.coalesce(F.col("_label"), F.lit(OTHER))),
    })
    return _page_counts(rows, ev, ["master_category", "category_lookup"])
