"""Reusable DataFrame -> DataFrame building blocks shared by the reports."""

from ecomlens.operators.items import item_rows, ITEM_FIELDS
from ecomlens.operators.joins import null_safe_join
from ecomlens.operators.taxonomy import classify_urls, page_type_column, slug_column, with_brand
from ecomlens.operators.rollups import expand_segments, normalize_rollup, with_rates

__all__ = [
    "item_rows",
    "ITEM_FIELDS",
    "null_safe_join",
    "classify_urls",
    "page_type_column",
    "slug_column",
    "with_brand",
    "expand_segments",
    "normalize_rollup",
    "with_rates",
]
