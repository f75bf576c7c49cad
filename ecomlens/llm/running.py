"""Running totals over a global order, without sorting the whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved


def with_running_totals(rows: DataFrame, order: list[str], measures: dict[str, str]) -> DataFrame:
    """``rows`` with, per measure, the sum over all rows that precede a row in ``order``.

    ``measures`` maps each new column to the column it sums. Rows are range-partitioned by
    ``order``; each partition's total is small enough to be summed up in one place, and each
    row adds its position within its own partition. Equal keys are told apart by their place
    in the input, so a key that holds many rows is spread over several partitions.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, "_place"]
    placed = saved(rows.withColumn("_place", F.monotonically_increasing_id())
                       .repartitionByRange(parts, *keys)
                       .withColumn("_part", F.spark_partition_id()), "ordered-rows")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(*[F.sum(c).alias(f"_{name}") for name, c in measures.items()])
    totals = totals.select("_part", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in measures])
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    def total(name: str, column: str) -> Column:
        return (F.coalesce(F.sum(column).over(within), F.lit(0)) + F.col(f"_{name}")).alias(name)

    return placed.join(totals, "_part").select(*rows.columns, *[total(n, c) for n, c in measures.items()])
