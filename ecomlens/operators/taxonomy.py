"""URL taxonomy: brand, category slug, division and page type of a page URL.

Brand detection is an ordered rule table (lowest ``rule_order`` wins): a URL carries a
brand when, ignoring ASCII case, the part after a later ``/`` of ``/categories/<...>/``
starts with the rule's token. Rules are joined on the token, so their number has no limit.
Category labels come from a slug table joined on the first ``/categories/<slug>/`` segment.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.urls import rx

NON_BRAND = "Non-Brand"
OTHER = "Other"
OTHER_CATEGORY = "Other Category"
NON_CATEGORY_PAGE = "Non-Category Page"


def _path_starts(url: Column) -> Column:
    """What follows each ``/`` after ``/categories/``, per line of ``url``."""
    def after_slashes(rest: Column) -> Column:
        pieces = F.split(rest, "/")
        tails = F.transform(pieces, lambda _, i: F.array_join(F.slice(pieces, i + 2, F.size(pieces)), "/"))
        return F.slice(tails, 1, F.size(pieces) - 1)

    return F.flatten(F.transform(F.regexp_extract_all(url, F.lit(rx("/categories/(.*)")), 1), after_slashes))


def rule_brands(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule) for every row of ``urls`` (one column, ``url``) that some rule matches.

    ``rule`` is a struct of rule_order and brand: the first matching rule, and of rules with
    the same order the smallest brand. Each path part is cut to the token lengths that occur
    and joined with the tokens.
    """
    def folded(c: str) -> Column:
        return F.translate(c, ascii_uppercase, ascii_lowercase)

    tokens = (rules.filter(F.col("token").isNotNull()).groupBy(folded("token").alias("token"))
                   .agg(F.min(F.struct("rule_order", "brand")).alias("rule")))
    # No more numbers than the longest token has characters.
    lengths = sorted(r[0] for r in tokens.select(F.length("token")).distinct().collect()) or [0]
    heads = F.flatten(F.transform(_path_starts(folded("url")), lambda s: F.array(*[F.substring(s, 1, n) for n in lengths])))
    return (urls.select("url", F.explode(F.array_distinct(heads)).alias("token")).join(tokens, "token")
                .groupBy("url").agg(F.min("rule").alias("rule")))


def with_brand(df: DataFrame, url_col: str, rules: DataFrame) -> DataFrame:
    """Add PDP_Brand of ``url_col``: the first matching rule's brand, else 'Non-Brand' for any
    URL with two segments under /categories/, else NULL. Each distinct URL is matched once."""
    found = rule_brands(df.select(F.col(url_col).alias("url")).distinct(), rules)
    found = found.select(F.col("url").alias("_url"), F.col("rule").alias("_rule"))
    brand = (F.when(F.col("_rule").isNotNull(), F.col("_rule.brand"))
              .when(F.col(url_col).rlike(rx(r"/categories/.+/.+", ignore_case=True)), F.lit(NON_BRAND)))
    return df.join(found, F.col(url_col) == F.col("_url"), "left").withColumn("PDP_Brand", brand).drop("_url", "_rule")


def slug_column(url: Column) -> Column:
    """First ``/categories/<slug>/`` segment (case-sensitive), NULL if none."""
    return F.get(F.regexp_extract_all(url, F.lit(r"/categories/([^/]+)/"), 1), 0)


def page_type_column(url: Column) -> Column:
    """'category' for a category landing URL; else the last path segment of a deeper
    /categories/ URL (which may carry a query string); else 'Other'."""
    last = F.get(F.regexp_extract_all(url, F.lit(rx(r"/categories/.*/([^/]+)/?$")), 1), 0)
    return (F.when(url.rlike(rx(r"/categories/[^/]+/?$")), F.lit("category"))
             .when(url.rlike(rx(r"/categories/.*/.*/?$")), last)
             .otherwise(F.lit(OTHER)))


def classify_urls(df: DataFrame, url_col: str, rules: DataFrame, slugs: DataFrame) -> DataFrame:
    """Add PDP_Brand, category_lookup, master_category and page_type for ``url_col``.

    A NULL URL gets NULL, 'Other', 'Non-Category Page' and 'Other'. Apply it after
    aggregating to the report grain, since all four columns depend on the URL alone.
    """
    url = F.col(url_col)
    lookup = slugs.select(F.col("slug").alias("_slug"), F.col("category_label").alias("_label"),
                          F.col("master_category").alias("_master"))
    with_slug = with_brand(df, url_col, rules).withColumn("_slug_key", slug_column(url))
    joined = with_slug.join(lookup, with_slug["_slug_key"] == lookup["_slug"], "left")
    in_categories = F.coalesce(url.contains("/categories/"), F.lit(False))
    return (joined.withColumns({
        "category_lookup": F.when(~in_categories, F.lit(OTHER))
                            .otherwise(F.coalesce(F.col("_label"), F.lit(OTHER))),
        "master_category": F.when(~in_categories, F.lit(NON_CATEGORY_PAGE))
                            .otherwise(F.coalesce(F.col("_master"), F.lit(OTHER_CATEGORY))),
        "page_type": F.when(url.isNull(), F.lit(OTHER)).otherwise(page_type_column(url)),
    }).drop("_slug_key", "_slug", "_label", "_master"))
