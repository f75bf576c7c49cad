"""Readers for the event export and the lookup tables.

The export is one logical table partitioned by delivery day (``shard_date``). It may
be a single Parquet file or a folder of ``shard_date=YYYY-MM-DD`` partitions; either
way the day range is applied as a filter on ``shard_date`` so that Spark prunes
partitions (folder layout) or row groups (single file) before reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.sources.schema import BRAND_RULES_SCHEMA, CATEGORY_SLUGS_SCHEMA, EVENT_SCHEMA

DateLike = str | dt.date | None


def _as_date(d: DateLike) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def day_range(start: DateLike = None, end: DateLike = None, col: str = "shard_date") -> Column:
    """Inclusive day-range predicate on ``col``; an open end is unbounded."""
    cond = F.lit(True)
    s, e = _as_date(start), _as_date(end)
    if s is not None:
        cond = cond & (F.col(col) >= F.lit(s))
    if e is not None:
        cond = cond & (F.col(col) <= F.lit(e))
    return cond


def read_events(spark: SparkSession, path: str, start: DateLike = None, end: DateLike = None,
                host: str | None = None, names: Iterable[str] | None = None) -> DataFrame:
    """Read the event export with its declared schema, cut to a shard-day range.

    ``host`` keeps rows whose ``device.web_info.hostname`` equals it exactly; ``names``
    keeps the listed event names. Both become pushed-down Parquet filters.
    """
    df = spark.read.schema(EVENT_SCHEMA).parquet(path)
    if start is not None or end is not None:
        df = df.filter(day_range(start, end))
    if host is not None:
        df = df.filter(F.col("device.web_info.hostname") == F.lit(host))
    if names is not None:
        df = df.filter(F.col("event_name").isin(list(names)))
    return df


class Tables:
    """Locates the tables of one export under a root folder (``<root>/<name>.parquet``).

    ``paths`` overrides the location of individual tables, e.g. to point the event
    table at a partitioned folder elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.parquet")

    def events(self, start: DateLike = None, end: DateLike = None, host: str | None = None,
               names: Iterable[str] | None = None) -> DataFrame:
        return read_events(self.spark, self.path("ga_events"), start, end, host, names)

    def session_sources(self) -> DataFrame:
        return self.spark.read.parquet(self.path("session_sources"))

    def brand_rules(self) -> DataFrame:
        return self.spark.read.schema(BRAND_RULES_SCHEMA).parquet(self.path("brand_rules"))

    def category_slugs(self) -> DataFrame:
        return self.spark.read.schema(CATEGORY_SLUGS_SCHEMA).parquet(self.path("category_slugs"))
