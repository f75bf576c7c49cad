"""Streaming reports over newly landed export files.

Rows may land in any order and late; none is dropped for lateness, so no watermark is
set and every row updates the groups of its own day. State lives in the query's
checkpoint, and the published tables are rewritten by ``foreachBatch`` with replace
semantics (a re-run of a micro-batch writes the same rows), so a restart from the
checkpoint neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecomlens.functions import event_day, has_param_string, param_str, session_key, valid_transaction
from ecomlens.operators import item_rows, null_safe_join
from ecomlens.plans.errors import CHECKOUT_ERROR, cohorts_from_state
from ecomlens.plans.kpis import DEFAULT_HOST
from ecomlens.sources import EVENT_SCHEMA
from ecomlens.sources.sinks import overwrite_days, read_or_none, replace_table, shared_dir

USER_BUCKETS = 64
# State of users and sessions only grows, so it is kept on the executors' disks, not in their memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

_KPI_KINDS = {
    "total_users": "user",
    "sessions": "session",
    "users_with_add_to_cart": "atc",
    "users_with_view_cart": "view_cart",
    "users_with_begin_CheckOut": "checkout",
    "users_with_transaction": "txn",
}


def read_events_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export files landing under ``source`` with the declared schema."""
    r = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def start_stream(df: DataFrame, mode: str, checkpoint: str, sink, trigger: dict | None) -> StreamingQuery:
    spark = df.sparkSession
    shared_dir(spark)
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(**(trigger or {"processingTime": "1 minute"}))
    # A query keeps the settings that its session has when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return w.start()
    finally:
        spark.conf.set(STATE_STORE, before)


# --------------------------------------------------------------------------- daily KPIs

def daily_kpis_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                      host: str | None = DEFAULT_HOST, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily KPI table at ``output`` current as export files land in ``source``.

    Each row becomes distinct facts (day, kind, value): a user, a session key, a user
    with each step. Streaming deduplication keeps every fact once in checkpointed state
    and a streaming count per (day, kind) turns them into exact distinct counts. The
    per-day table is small (one row per day), so each micro-batch republishes it.
    """
    ev = read_events_stream(spark, source)
    if host is not None:
        ev = ev.filter(F.col("device.web_info.hostname") == F.lit(host))
    user = F.col("user_pseudo_id")
    name = F.col("event_name")
    facts = F.array(
        F.struct(F.lit("day").alias("kind"), F.lit("").alias("value")),
        F.struct(F.lit("user").alias("kind"), user.alias("value")),
        F.struct(F.lit("session").alias("kind"), session_key().alias("value")),
        F.struct(F.lit("atc").alias("kind"), F.when(name == "add_to_cart", user).alias("value")),
        F.struct(F.lit("view_cart").alias("kind"), F.when(name == "view_cart", user).alias("value")),
        F.struct(F.lit("checkout").alias("kind"), F.when(name == "begin_checkout", user).alias("value")),
        F.struct(F.lit("txn").alias("kind"), F.when(valid_transaction().isNotNull(), user).alias("value")),
    )
    counts = (ev.select("shard_date", F.explode(facts).alias("f"))
                .select("shard_date", "f.kind", "f.value")
                .filter(F.col("value").isNotNull())
                .dropDuplicates(["shard_date", "kind", "value"])
                .groupBy("shard_date", "kind").count())

    def publish(batch: DataFrame, _batch_id: int) -> None:
        table = (batch.groupBy(F.col("shard_date").alias("event_date"))
                      .pivot("kind", ["day", *_KPI_KINDS.values()]).agg(F.first("count"))
                      .select("event_date", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(c)
                                              for c, k in _KPI_KINDS.items()]))
        replace_table(table, output)

    return start_stream(counts, "complete", checkpoint, publish, trigger)


# --------------------------------------------------------------------------- item cart volume

_ITEM_KEYS = ["date", "market_id", "item_name", "item_category", "add_to_cart_type"]


def _upsert_days(spark: SparkSession, changed: DataFrame, table: str, keys: list[str], day_col: str) -> None:
    """Replace the rows of ``changed`` (matched on ``keys``, NULLs equal) in the day
    partitions they touch; other days are not rewritten."""
    changed = changed.checkpoint()
    old = read_or_none(spark, table)
    if old is not None:
        days = changed.select(day_col).distinct()
        kept = null_safe_join(null_safe_join(old, days, [day_col], "left_semi"), changed.select(*keys), keys, "left_anti")
        changed = kept.unionByName(changed).checkpoint()
    overwrite_days(changed, table, day_col)


def item_cart_volume_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep units and item rows per day, market, item and source current.

    A streaming sum and count per group (updated groups only, each micro-batch) are
    merged into the day partitions of ``output`` they belong to.
    """
    ev = read_events_stream(spark, source)
    rows = item_rows(ev.select(event_day().alias("date"), param_str("market_id").alias("market_id"), "items"),
                     ["item_name", "item_category", "add_to_cart_type", "quantity"])
    agg = rows.groupBy(*_ITEM_KEYS).agg(F.sum("quantity").alias("item_add_to_cart"),
                                        F.count("*").alias("add_to_cart_events"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        _upsert_days(spark, batch, output, _ITEM_KEYS, "date")

    return start_stream(agg, "update", checkpoint, publish, trigger)


# --------------------------------------------------------------------------- error recovery

def error_recovery_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                          error_id: str = CHECKOUT_ERROR, trigger: dict | None = None) -> StreamingQuery:
    """Keep checkout-error cohorts and their recovery current.

    A streaming aggregate per user with an error or a purchase holds the first error (earliest time, then day, then
    market) and the last purchase time. Updated users are merged into a per-user table
    at ``output``/users, bucketed by a hash of the user so only touched buckets are
    rewritten; the cohort table at ``output``/cohorts is rebuilt from it.
    """
    ev = read_events_stream(spark, source)
    is_error = has_param_string("error_id", error_id)
    err = F.when(is_error,
                 F.struct(F.col("event_timestamp").alias("ts"), F.col("event_date"),
                          param_str("market_id").alias("market_id")))
    agg = (ev.filter(is_error | (F.col("event_name") == "purchase"))
             .select("user_pseudo_id", err.alias("err"),
                     F.when(F.col("event_name") == "purchase", F.col("event_timestamp")).alias("purchase_ts"))
             .groupBy("user_pseudo_id")
             .agg(F.min("err").alias("first"), F.max("purchase_ts").alias("last_purchase_ts")))
    users = f"{output}/users"

    def publish(batch: DataFrame, _batch_id: int) -> None:
        changed = batch.withColumn("bucket", F.pmod(F.xxhash64("user_pseudo_id"), F.lit(USER_BUCKETS)))
        _upsert_days(spark, changed, users, ["user_pseudo_id"], "bucket")
        # The stated schema also reads a table that no batch has given a row yet.
        state = spark.read.schema(changed.schema).parquet(users)
        replace_table(cohorts_from_state(state), f"{output}/cohorts")

    return start_stream(agg, "update", checkpoint, publish, trigger)
