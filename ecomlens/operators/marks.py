"""Telling which rows may have a match elsewhere, without sending the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers of 64 bits in the bitmap of rows that may have a match.
MARK_WORDS = 1 << 19


def marked(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with a column ``marked``: whether they may be in ``keys``, by a bitmap over hashes of the columns ``on``.

    The bitmap has at most MARK_WORDS numbers, so it can be sent to every task, and unmarked
    rows never have to leave theirs. Every row in ``keys`` is marked; so are rows that share a
    bit with one, which a later join or grouping has to tell apart.
    """
    def word(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64(*on), F.lit(64 * MARK_WORDS))
        return df.withColumn("word", F.shiftright(place, 6)).withColumn("bit", F.expr(f"shiftleft(1L, int(pmod(xxhash64({', '.join(on)}), 64L)))"))

    marks = word(keys.select(*on)).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))
    return word(rows).join(F.broadcast(marks), "word", "left").withColumn("marked", found).drop("word", "bit", "bits")
