"""Runnable reports: each function reads the export under ``tables_dir`` and returns the
report DataFrame.

``tables_dir`` holds ``ga_events.parquet`` (a file or a folder partitioned by
``shard_date``), ``brand_rules.parquet`` and ``category_slugs.parquet``. ``start`` and
``end`` bound the shard days (inclusive; open by default). Nothing here writes; see
:mod:`ecomlens.plans.rebuild` for the daily rebuild that replaces stored tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ecomlens.plans import (approx, audience, curated, devices, errors, flat, funnels, graphs, growth, items, kpis, landing, models,
                            monitoring, orders, pages, paths, products, quality, rebuild, recommendations, rollups, search, timing)
from ecomlens.plans.kpis import DEFAULT_HOST
from ecomlens.sources import Tables, publish_table, shared_dir
from ecomlens.sources.tables import DateLike


def _ev(spark: SparkSession, tables_dir: str, start: DateLike, end: DateLike) -> DataFrame:
    return Tables(spark, tables_dir).events(start, end)


# ----------------------------------------------------------------- KPIs and funnels

def daily_kpis(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    return kpis.daily_kpis(_ev(spark, tables_dir, start, end), host)


def approx_daily_kpis(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST, rsd=0.015):
    return kpis.approx_daily_kpis(_ev(spark, tables_dir, start, end), host, rsd)


def search_user_kpis(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    return kpis.search_user_kpis(_ev(spark, tables_dir, start, end), host)


def search_term_performance(spark, tables_dir, start=None, end=None):
    return search.search_term_performance(_ev(spark, tables_dir, start, end))


def device_funnel(spark, tables_dir, start=None, end=None):
    return devices.device_funnel(_ev(spark, tables_dir, start, end))


def landing_page_performance(spark, tables_dir, start=None, end=None):
    return landing.landing_page_performance(_ev(spark, tables_dir, start, end))


def login_conversion(spark, tables_dir, start=None, end=None):
    return devices.login_conversion(_ev(spark, tables_dir, start, end))


def checkout_step_timing(spark, tables_dir, start=None, end=None):
    return timing.checkout_step_timing(_ev(spark, tables_dir, start, end))


def pdp_funnel(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    return funnels.pdp_funnel(_ev(spark, tables_dir, start, end), host)


def pcp_funnel(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    return funnels.pcp_funnel(_ev(spark, tables_dir, start, end), host)


def catalog_funnel(spark, tables_dir, start=None, end=None):
    return funnels.catalog_funnel(_ev(spark, tables_dir, start, end))


def market_purchase_funnel(spark, tables_dir, start=None, end=None):
    return funnels.market_purchase_funnel(_ev(spark, tables_dir, start, end))


def market_funnel_rates(spark, tables_dir, start=None, end=None):
    return funnels.market_funnel_rates(_ev(spark, tables_dir, start, end))


def segment_funnel(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    return funnels.segment_funnel(_ev(spark, tables_dir, start, end), host)


def session_segments(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    return funnels.session_segments(_ev(spark, tables_dir, start, end), host)


def registration_funnel(spark, tables_dir, start=None, end=None):
    return funnels.registration_funnel(_ev(spark, tables_dir, start, end))


def revenue_per_user(spark, tables_dir, start=None, end=None):
    return funnels.revenue_per_user(_ev(spark, tables_dir, start, end))


def ordered_checkout_funnel(spark, tables_dir, start=None, end=None):
    return funnels.ordered_checkout_funnel(_ev(spark, tables_dir, start, end))


def cart_abandonment(spark, tables_dir, start=None, end=None):
    return funnels.cart_abandonment(_ev(spark, tables_dir, start, end))


# ----------------------------------------------------------------- checkout errors

def checkout_errors(spark, tables_dir, start=None, end=None, error_id=errors.CHECKOUT_ERROR):
    return errors.checkout_errors(_ev(spark, tables_dir, start, end), error_id)


def checkout_error_rates(spark, tables_dir, start=None, end=None, error_id=errors.CHECKOUT_ERROR):
    return errors.checkout_error_rates(_ev(spark, tables_dir, start, end), error_id)


def first_checkout_error(spark, tables_dir, start=None, end=None, error_id=errors.CHECKOUT_ERROR):
    return errors.first_checkout_error(_ev(spark, tables_dir, start, end), error_id)


def error_recovery(spark, tables_dir, start=None, end=None, error_id=errors.CHECKOUT_ERROR):
    return errors.error_recovery(_ev(spark, tables_dir, start, end), error_id)


def error_recovery_rates(spark, tables_dir, start=None, end=None, error_id=errors.CHECKOUT_ERROR):
    return errors.error_recovery_rates(_ev(spark, tables_dir, start, end), error_id)


# ----------------------------------------------------------------- items and attribution

def cart_adds_by_page(spark, tables_dir, start=None, end=None):
    return items.cart_adds_by_page(_ev(spark, tables_dir, start, end))


def item_view_cart_sessions(spark, tables_dir, start=None, end=None):
    return items.item_view_cart_sessions(_ev(spark, tables_dir, start, end))


def item_cart_volume(spark, tables_dir, start=None, end=None):
    return items.item_cart_volume(_ev(spark, tables_dir, start, end))


def item_cart_removals(spark, tables_dir, start=None, end=None):
    return items.item_cart_removals(_ev(spark, tables_dir, start, end))


def item_cart_source_sessions(spark, tables_dir, start=None, end=None, sources=None):
    return items.item_cart_source_sessions(_ev(spark, tables_dir, start, end), sources)


def item_view_rows(spark, tables_dir, start=None, end=None):
    return items.item_view_rows(_ev(spark, tables_dir, start, end))


def item_cart_source_rows(spark, tables_dir, start=None, end=None):
    return items.item_cart_source_rows(_ev(spark, tables_dir, start, end))


def item_totals(spark, tables_dir, start=None, end=None):
    return items.item_totals(_ev(spark, tables_dir, start, end))


def item_source_performance(spark, tables_dir, start=None, end=None, sources=None):
    ev = _ev(spark, tables_dir, start, end)
    return items.item_source_performance(items.item_totals(ev), items.item_cart_source_sessions(ev, sources))


def link_interactions(spark, tables_dir, start=None, end=None):
    return items.link_interactions(_ev(spark, tables_dir, start, end))


def item_dwell(spark, tables_dir, start=None, end=None):
    return items.item_dwell(_ev(spark, tables_dir, start, end))


def item_engagement(spark, tables_dir, start=None, end=None, sources=None,
                    link_class=items.INFO_LINK_CLASS, min_seconds=10, min_clicks=2):
    ev = _ev(spark, tables_dir, start, end)
    return items.item_engagement(items.item_view_rows(ev), items.item_dwell(ev), items.link_interactions(ev),
                                 items.item_cart_source_rows(ev), sources, link_class, min_seconds, min_clicks)


def atc_source_share(spark, tables_dir, start=None, end=None):
    return items.atc_source_share(_ev(spark, tables_dir, start, end))


def top_items_by_cart_sessions(spark, tables_dir, start=None, end=None, k=10):
    return items.top_items_by_cart_sessions(_ev(spark, tables_dir, start, end), k)


def item_coview_pairs(spark, tables_dir, start=None, end=None, min_sessions=2):
    return items.item_coview_pairs(_ev(spark, tables_dir, start, end), min_sessions)


# ----------------------------------------------------------------- pages

def classify_page_urls(spark, tables_dir, start=None, end=None):
    t = Tables(spark, tables_dir)
    return pages.classify_page_urls(t.events(start, end), t.brand_rules(), t.category_slugs())


def enriched_page_views(spark, tables_dir, start=None, end=None):
    return pages.enriched_page_views(_ev(spark, tables_dir, start, end))


def page_performance(spark, tables_dir, start=None, end=None):
    t = Tables(spark, tables_dir)
    return pages.page_performance(t.events(start, end), t.brand_rules(), t.category_slugs())


def page_performance_by_sku_param(spark, tables_dir, start=None, end=None):
    t = Tables(spark, tables_dir)
    return pages.page_performance_by_sku_param(t.events(start, end), t.brand_rules(), t.category_slugs())


def brand_daily_performance(spark, tables_dir, start=None, end=None):
    t = Tables(spark, tables_dir)
    return pages.brand_daily_performance(t.events(start, end), t.brand_rules())


def category_daily_performance(spark, tables_dir, start=None, end=None):
    t = Tables(spark, tables_dir)
    return pages.category_daily_performance(t.events(start, end), t.category_slugs())


# ----------------------------------------------------------------- flat views and roll-ups

def flatten_event_params(spark, tables_dir, start=None, end=None):
    return flat.flatten_event_params(_ev(spark, tables_dir, start, end))


def explode_event_items(spark, tables_dir, start=None, end=None):
    return flat.explode_event_items(_ev(spark, tables_dir, start, end))


def session_rollup(spark, tables_dir, start=None, end=None):
    return rollups.session_rollup(_ev(spark, tables_dir, start, end))


def user_day_rollup(spark, tables_dir, start=None, end=None):
    return rollups.user_day_rollup(_ev(spark, tables_dir, start, end))


# ----------------------------------------------------------------- audience and quality

def weekly_retention_cohorts(spark, tables_dir, start=None, end=None):
    return audience.weekly_retention_cohorts(_ev(spark, tables_dir, start, end))


def time_to_first_purchase(spark, tables_dir, start=None, end=None):
    return audience.time_to_first_purchase(_ev(spark, tables_dir, start, end))


def event_quality_checks(spark, tables_dir, start=None, end=None):
    return quality.event_quality_checks(_ev(spark, tables_dir, start, end))


def late_arrivals(spark, tables_dir, start=None, end=None):
    return quality.late_arrivals(_ev(spark, tables_dir, start, end))


def duplicate_transactions(spark, tables_dir, start=None, end=None):
    return quality.duplicate_transactions(_ev(spark, tables_dir, start, end))


# ----------------------------------------------------------------- orders and buyers

def channel_attribution(spark, tables_dir, start=None, end=None, days=30):
    t = Tables(spark, tables_dir)
    return orders.channel_attribution(t.events(start, end), t.session_sources(), days)


def buyer_value_scores(spark, tables_dir, start=None, end=None):
    return orders.buyer_value_scores(_ev(spark, tables_dir, start, end))


def revenue_reconciliation(spark, tables_dir, start=None, end=None):
    return orders.revenue_reconciliation(_ev(spark, tables_dir, start, end))


def user_base_growth(spark, tables_dir, start=None, end=None):
    return growth.user_base_growth(_ev(spark, tables_dir, start, end))


def purchase_paths(spark, tables_dir, start=None, end=None, min_percent=1.0):
    return paths.purchase_paths(_ev(spark, tables_dir, start, end), min_percent)


# ----------------------------------------------------------------- products

def product_catalogue(spark, tables_dir, start=None, end=None, output_root=None):
    """Replace the stored catalogue, which reports join through the catalog view ``product_catalogue``,
    and return it. Its folders go under ``output_root`` (default: ``reports`` under the cluster's shared folder)."""
    root = output_root or f"{shared_dir(spark)}/reports"
    return spark.read.parquet(publish_table(products.product_catalogue(_ev(spark, tables_dir, start, end)), root, "product_catalogue"))


def reorder_due(spark, tables_dir, min_gaps=3):
    return products.reorder_due(_ev(spark, tables_dir, None, None), min_gaps)


# ----------------------------------------------------------------- monitoring

def kpi_anomalies(spark, tables_dir, start=None, end=None, threshold=5.0):
    return monitoring.kpi_anomalies(_ev(spark, tables_dir, start, end), threshold)


def automated_traffic(spark, tables_dir, start=None, end=None, host=DEFAULT_HOST):
    """Daily KPIs of people: automated visitors are found by their behaviour and left out."""
    return monitoring.people_kpis(_ev(spark, tables_dir, start, end), host)


# ----------------------------------------------------------------- curated events

def curated_events(spark, tables_dir, start=None, end=None, root=None):
    """Bring the curated store at ``root`` (default: a new one in the cluster's shared folder) up
    to date with the shards of the range, and return its events."""
    root = root or f"{shared_dir(spark)}/curated/{uuid.uuid4().hex}"
    return curated.curated_events(curated.curate_events(spark, _ev(spark, tables_dir, start, end), root))


# ----------------------------------------------------------------- approximate reports

def approx_sessions_by_page(spark, tables_dir, start=None, end=None, rsd=0.015):
    return approx.approx_sessions_by_page(_ev(spark, tables_dir, start, end), rsd)


def approx_dwell_quantiles(spark, tables_dir, start=None, end=None, accuracy=10_000):
    return approx.approx_dwell_quantiles(_ev(spark, tables_dir, start, end), accuracy)


def approx_top_pages(spark, tables_dir, start=None, end=None, phi=0.01):
    return approx.approx_top_pages(_ev(spark, tables_dir, start, end), phi)


# ----------------------------------------------------------------- graphs

def shared_session_id_components(spark, tables_dir, start=None, end=None):
    return graphs.shared_session_id_components(_ev(spark, tables_dir, start, end))


def page_transition_rank(spark, tables_dir, start=None, end=None, damping=0.85):
    return graphs.page_transition_rank(_ev(spark, tables_dir, start, end), damping)


# ----------------------------------------------------------------- models

def session_purchase_propensity(spark, tables_dir, model_dir=None, split=models.DEFAULT_SPLIT):
    """Train on sessions before ``split``, score the rest; the model goes to ``model_dir``
    (default: a new folder per run under the cluster's shared checkpoint folder)."""
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    target = model_dir or f"{shared_dir(spark)}/models/session_purchase_propensity/{run}"
    return models.session_purchase_propensity(_ev(spark, tables_dir, None, None), target, split)


def product_recommendations(spark, tables_dir, model_dir=None, split=recommendations.DEFAULT_SPLIT, k=10):
    """Learn from shards before ``split``; the model goes to ``model_dir`` (default: a new folder per run
    under the cluster's shared checkpoint folder)."""
    target = model_dir or f"{shared_dir(spark)}/models/product_recommendations/{uuid.uuid4().hex}"
    return recommendations.product_recommendations(_ev(spark, tables_dir, None, None), target, split, k)


def daily_revenue_forecast(spark, tables_dir, start=None, end=None, horizon=7, half_life=112.0):
    return models.daily_revenue_forecast(_ev(spark, tables_dir, start, end), horizon, half_life)


# ----------------------------------------------------------------- daily rebuild

def daily_rebuild_all(spark, tables_dir, output_root=None, starts=None, end=None):
    """Rebuild and replace every stored report; ``starts`` maps reports to their first
    shard day (default: all history). Tables go under
    ``output_root`` (default: ``reports`` under the cluster's shared folder)."""
    root = output_root or f"{shared_dir(spark)}/reports"
    return rebuild.rebuild_all(spark, tables_dir, root, starts, end)
