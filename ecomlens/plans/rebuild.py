"""The daily rebuild: recompute every stored report for its configured window and
replace its table.

Each stored report has a start date; the window ends yesterday (UTC). Late rows are
picked up because every run rebuilds the whole window. Reports are read through catalog
views of their names; ``item_source_performance`` is a view over the two it combines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.functions.urls import trim_pattern
from ecomlens.plans import errors, funnels, items, kpis, pages, quality
from ecomlens.sources import Tables, publish_table


def _stored_reports(tables: Tables) -> dict[str, Callable[[DataFrame], DataFrame]]:
    return {
        "event_quality_checks": quality.event_quality_checks,
        "daily_kpis": kpis.daily_kpis,
        "search_user_kpis": kpis.search_user_kpis,
        "pdp_funnel": funnels.pdp_funnel,
        "pcp_funnel": funnels.pcp_funnel,
        "catalog_funnel": funnels.catalog_funnel,
        "market_purchase_funnel": funnels.market_purchase_funnel,
        "segment_funnel": funnels.segment_funnel,
        "revenue_per_user": funnels.revenue_per_user,
        "checkout_errors": errors.checkout_errors,
        "error_recovery": errors.error_recovery,
        "cart_adds_by_page": items.cart_adds_by_page,
        "item_cart_volume": items.item_cart_volume,
        "item_cart_source_sessions": items.item_cart_source_sessions,
        "item_totals": items.item_totals,
        "page_performance": lambda ev: pages.page_performance(ev, tables.brand_rules(), tables.category_slugs()),
        "page_performance_by_sku_param":
            lambda ev: pages.page_performance_by_sku_param(ev, tables.brand_rules(), tables.category_slugs()),
    }


def yesterday() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def item_source_view() -> str:
    """SQL of :func:`ecomlens.plans.items.item_source_performance` over the stored reports."""
    def cleaned(column: str, case: str = "upper") -> str:
        return f"{case}(regexp_replace({column}, r'{trim_pattern()}', '')) AS {column}"

    def total(column: str) -> str:
        return f"sum(coalesce({column}, 0)) AS {column}"

    keys = ", ".join(["date", *map(cleaned, ["market_id", "item_category", "item_name"])])
    return f"""
        WITH totals AS (
          SELECT {keys}, {total("view_item_sessions")}, {total("sessions_purchase")}, {total("item_revenue")}
          FROM item_totals GROUP BY ALL),
        sources AS (
          SELECT {keys}, {cleaned("add_to_cart_type", "lower")}, {total("sessions_add_to_cart")}
          FROM item_cart_source_sessions GROUP BY ALL)
        SELECT t.date, t.market_id, s.add_to_cart_type, t.item_category, t.item_name, t.view_item_sessions,
               coalesce(s.sessions_add_to_cart, 0) AS sessions_add_to_cart, t.sessions_purchase,
               CAST(t.item_revenue AS DOUBLE) AS item_revenue
        FROM totals t LEFT JOIN sources s
          ON t.date = s.date AND t.market_id = s.market_id AND t.item_category = s.item_category AND t.item_name = s.item_name"""


def rebuild_all(spark: SparkSession, tables_dir: str, output_root: str,
                starts: dict[str, str | None] | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Replace every stored report and return one row per table or view: report, start,
    end, rows, path (NULL for the view).

    Each report is written to a new folder under ``output_root/<report>`` and read through
    the catalog view of its name. ``starts`` maps report name to its first shard day
    (missing or None: all history); ``end`` defaults to yesterday.
    """
    tables = Tables(spark, tables_dir)
    last = end or yesterday()
    starts = starts or {}
    stored = [(name, starts.get(name), publish_table(build(tables.events(starts.get(name), last)), output_root, name))
              for name, build in _stored_reports(tables).items()]
    spark.sql(f"CREATE OR REPLACE VIEW item_source_performance AS {item_source_view()}")
    counted = [spark.table(name).agg(F.count("*").alias("rows"))
                    .select(F.lit(name).alias("report"), F.lit(first).cast("string").alias("start"), F.lit(str(last)).alias("end"),
                            "rows", F.lit(path).cast("string").alias("path"))
               for name, first, path in [*stored, ("item_source_performance", None, None)]]
    return reduce(DataFrame.unionByName, counted)
