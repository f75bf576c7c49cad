"""Exact ranks over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.sources.sinks import checkpointed


def with_rows_below(rows: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with the number of rows whose ``value`` is smaller, as column ``name``.

    Rows are first counted per distinct value, so a value that many rows share costs one row.
    The values are dealt out by ranges; each range needs only the total of those before it.
    ``value`` must not be NULL.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    ranges = checkpointed(counts.repartitionByRange(parts, "_value").withColumn("_range", F.spark_partition_id()))
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum("_n").alias("_total")).select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(totals, "_range")
    below = below.select("_value", (F.col("_within") + F.col("_before")).alias(name))
    return rows.join(below, rows[value] == below["_value"]).select(*rows.columns, name)


def medians(rows: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``n`` and the exact ``median`` of the whole number ``value`` per group of ``by``, or of all rows if ``by`` is empty.

    The median of an even number of rows is the mean of the middle two; that of none is NULL.
    Neither a large group nor the whole table is sorted in one task: equal values are counted
    first and then dealt out by ranges. Groups and values must not be NULL.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = checkpointed(rows.groupBy(*by, F.col(value).alias("_value")).agg(F.count("*").alias("_n")))
    ranges = checkpointed(counts.repartitionByRange(parts, *by, "_value").withColumn("_range", F.spark_partition_id()))
    # One row per range and group in it.
    group = Window.partitionBy(*by)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranges.groupBy("_range", *by).agg(F.sum("_n").alias("_total"))
                    .select("_range", *by, F.sum("_total").over(group).alias("n"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_range", *by).orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.col("_within")

    def holds(place: str) -> Column:
        return F.expr(place).between(last - F.col("_n") + 1, last).cast("int")

    ranked = ranges.withColumn("_within", F.sum("_n").over(within)).join(totals, ["_range", *by])
    middle = F.col("_value") * (holds("(n + 1) div 2") + holds("n div 2 + 1"))
    return ranked.groupBy(*by).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), (F.sum(middle) / 2).alias("median"))
