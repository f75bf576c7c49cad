"""Checks on the delivered export: broken expectations, late rows, re-sent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import event_day, has_repeated_key, param_double, param_int, row_digest, valid_transaction
from ecomlens.operators.marks import marked


def event_quality_checks(ev: DataFrame) -> DataFrame:
    """Per shard: rows, duplicate rows and rows breaking the export's expectations.

    Duplicates are rows that equal an earlier one in every column (NULLs equal). A short hash of
    each row finds those that may repeat; only their digests are compared, never whole rows.
    """
    checks = ev.groupBy("shard_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("null_user_rows"),
        F.count_if(param_int("ga_session_id").isNull()).alias("missing_session_rows"),
        F.count_if(has_repeated_key()).alias("repeated_key_rows"),
        F.count_if(F.col("shard_date") > event_day()).alias("late_rows"),
        F.count_if(param_double("value").isNull() & param_int("value").isNotNull()).alias("int_slot_value_rows"),
        F.count_if((F.col("event_name") == "purchase") & valid_transaction().isNull()).alias("invalid_transaction_purchases"))
    hashed = ev.withColumn("hash", F.xxhash64(*ev.columns))
    repeated = hashed.groupBy("hash").agg(F.count("*").alias("rows")).filter("rows > 1")
    copies = (marked(hashed, repeated, ["hash"]).filter("marked").select("shard_date", row_digest(ev.columns).alias("row")).groupBy("shard_date", "row")
                .agg((F.count("*") - 1).alias("duplicate_rows")).select("shard_date", "duplicate_rows"))
    counts = ["row_count", "duplicate_rows", "null_user_rows", "missing_session_rows", "repeated_key_rows", "late_rows",
              "int_slot_value_rows", "invalid_transaction_purchases"]
    return (checks.unionByName(copies, allowMissingColumns=True).groupBy("shard_date")
                  .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


def late_arrivals(ev: DataFrame) -> DataFrame:
    """Event days that received rows in later shards, per (event day, shard)."""
    day = event_day()
    return (ev.select(day.alias("event_day"), "shard_date", "user_pseudo_id")
              .filter(F.col("shard_date") > F.col("event_day"))
              .groupBy("event_day", "shard_date")
              .agg(F.count("*").alias("late_rows"), F.count_distinct("user_pseudo_id").alias("users"))
              .select("event_day", "shard_date",
                      F.date_diff("shard_date", "event_day").cast("int").alias("days_late"),
                      "late_rows", "users"))


def duplicate_transactions(ev: DataFrame) -> DataFrame:
    """Transaction ids reported by more than one purchase row, and how the rows differ."""
    txn = valid_transaction()
    return (ev.filter((F.col("event_name") == "purchase") & txn.isNotNull())
              .groupBy(txn.alias("transaction_id"))
              .agg(F.count("*").alias("purchase_rows"),
                   F.count_distinct("event_timestamp").alias("distinct_timestamps"),
                   F.min("event_timestamp").alias("first_ts"),
                   F.max("event_timestamp").alias("last_ts"),
                   F.count_distinct("user_pseudo_id").alias("users"),
                   F.count_distinct("ecommerce.purchase_revenue").alias("distinct_revenues"))
              .filter(F.col("purchase_rows") >= 2))
