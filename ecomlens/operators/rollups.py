"""Roll-up helpers: segment expansion, key cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand_segments(df: DataFrame, segments: dict[str, Column | str], out_col: str = "Segment") -> DataFrame:
    """One row per segment whose flag is true; flags are dropped afterwards."""
    arr = F.array(*[F.when(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(False)), F.lit(name))
                    for name, c in segments.items()])
    flag_cols = [c for c in segments.values() if isinstance(c, str)]
    return (df.withColumn(out_col, F.explode(F.filter(arr, lambda s: s.isNotNull())))
              .drop(*flag_cols))


def normalize_rollup(df: DataFrame, keys: dict[str, Column], measures: list[str]) -> DataFrame:
    """Clean key columns with the given expressions, then merge rows whose cleaned keys
    are equal by summing ``measures`` with NULL counted as 0."""
    cleaned = df.withColumns(keys)
    return cleaned.groupBy(*keys.keys()).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in measures])


def with_rates(df: DataFrame, denominator: str, rates: dict[str, str]) -> DataFrame:
    """Add ``rate = numerator / denominator`` columns as doubles, NULL on a zero divisor."""
    d = F.col(denominator).cast("double")
    return df.withColumns({name: F.try_divide(F.col(num).cast("double"), d) for name, num in rates.items()})
