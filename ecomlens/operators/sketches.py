"""Bounded-memory summaries: mergeable frequent-items (Misra-Gries) counters.

Each task keeps at most ``k`` counters per group while it reads its rows; summaries of
different tasks are merged with ordinary Spark aggregation (add the counters of equal
items, then subtract the (k+1)-th largest sum per group and keep what stays positive).
After merging, every estimate is below the true count by at most N/(k+1), where N is
the group's row count, and never above it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _partial_summaries(group_type: T.DataType, k: int):
    def summarize(batches):
        summaries: dict = {}
        totals: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            batch = pdf.groupby(["g", "item"], dropna=False).size()
            for (g, item), n in batch.items():
                counts = summaries.setdefault(g, {})
                counts[item] = counts.get(item, 0) + int(n)
            for g, n in pdf.groupby("g", dropna=False).size().items():
                totals[g] = totals.get(g, 0) + int(n)
            for g in list(summaries):
                summaries[g] = _reduce(summaries[g], k)
        rows = [(g, item, c, False) for g, counts in summaries.items() for item, c in counts.items()]
        rows += [(g, None, n, True) for g, n in totals.items()]
        if rows:
            yield pd.DataFrame(rows, columns=["g", "item", "n", "is_total"])
    return summarize


def frequent_items(df: DataFrame, group_col: str, item_col: str, phi: float) -> DataFrame:
    """Per group: items seen in more than ``phi`` of the group's rows, with lower-bound
    counts within ``phi * N / 2`` of the truth, and the exact row count N.

    Rows with a NULL item are ignored. Output columns: group, item, est, total.
    """
    k = math.ceil(2.0 / phi)
    gtype = df.schema[group_col].dataType
    out_schema = T.StructType([
        T.StructField("g", gtype), T.StructField("item", T.StringType()),
        T.StructField("n", T.LongType()), T.StructField("is_total", T.BooleanType()),
    ])
    rows = df.select(F.col(group_col).alias("g"), F.col(item_col).cast("string").alias("item")) \
             .filter(F.col("item").isNotNull())
    partial = rows.mapInPandas(_partial_summaries(gtype, k), out_schema)
    totals = partial.filter("is_total").groupBy("g").agg(F.sum("n").alias("total"))
    summed = partial.filter(~F.col("is_total")).groupBy("g", "item").agg(F.sum("n").alias("n"))
    ranked = summed.withColumn("_rank", F.row_number().over(Window.partitionBy("g").orderBy(F.col("n").desc())))
    cut = ranked.filter(F.col("_rank") == k + 1).select("g", F.col("n").alias("_cut"))
    merged = (summed.join(cut, "g", "left")
                    .withColumn("est", F.col("n") - F.coalesce(F.col("_cut"), F.lit(0)))
                    .filter(F.col("est") > 0))
    return (merged.join(totals, "g")
                  .filter(F.col("est") > F.lit(phi) * F.col("total") / 2)
                  .select(F.col("g").alias(group_col), F.col("item").alias(item_col),
                          F.col("est").cast("bigint").alias("est"), F.col("total").cast("bigint").alias("total")))
