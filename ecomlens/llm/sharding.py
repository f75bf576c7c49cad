"""Contiguous shards of equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.running import with_running_totals


def byte_balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign each document to one of ``shards`` contiguous ranges of doc_id of equal bytes.

    A document's size is the UTF-8 length of its text plus one (a null text counts as empty).
    Running byte totals over the doc_id order are cut at equal targets; a document belongs to
    the shard that holds its middle byte, so a shard's size differs from the target by less
    than one document. Returns doc_id, size, text_crc32, shard (from 0) and slot (place in the
    shard, gapless from 0).

    Rows without a doc_id come first. Rows with equal ids or equal texts each get a slot of
    their own. With fewer documents than shards some shards stay empty; an empty table gives
    no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).cast("long").alias("one"))
    placed = with_running_totals(rows, ["doc_id"], {"bytes_before": "size", "rows_before": "one"})
    total = placed.agg(F.sum("size")).first()[0] or 1
    placed = placed.withColumn("shard", F.expr(f"cast((2 * bytes_before + size) * {int(shards)} div {2 * total} as int)"))
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (placed.join(first, "shard")
                  .select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot")))
