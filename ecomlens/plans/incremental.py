"""Incremental maintenance of stored tables from delivered batches of whole shards.

A batch is a DataFrame of export rows covering whole shard days. Each job keeps its state in a
:class:`ecomlens.sources.SnapshotStore` under its own root folder, dealt into buckets by key.
Applying a batch drops shard days that were applied before (a re-delivered batch changes
nothing), merges the rest into the buckets that it touches, and commits these together with
its days. A crash before the commit leaves the former tables, and a rerun does the same work
again. Merges are exact because every shard day enters exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.functions import param_int, param_str, valid_transaction
from ecomlens.plans.errors import CHECKOUT_ERROR, cohorts_from_state, error_state
from ecomlens.plans.kpis import DEFAULT_HOST, daily_kpis
from ecomlens.sources import SnapshotStore, bucket, checkpointed


def _apply(spark: SparkSession, batch: DataFrame, root: str,
           merge: Callable[[DataFrame, SnapshotStore], dict[str, DataFrame]]) -> SnapshotStore:
    """Commit the tables that ``merge(new_rows, store)`` makes of the shards not applied yet."""
    store = SnapshotStore(spark, root)
    applied = store.applied()
    new = batch.filter(~F.col("shard_date").isin(applied)) if applied else batch
    days = [r[0] for r in new.select("shard_date").distinct().collect()]  # one row per shard
    if days:
        store.commit(merge(new, store), days)
    return store


def _merged(store: SnapshotStore, table: str, delta: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``delta`` merged with the stored rows of the buckets that its keys fall into."""
    delta = checkpointed(delta.withColumn("part", bucket(key)))
    old = store.read(table, [r[0] for r in delta.select("part").distinct().collect()])
    rows = delta.drop("part")
    return merge(rows if old is None else old.unionByName(rows)).withColumn("part", bucket(key))


# --------------------------------------------------------------------------- daily KPIs

def apply_daily_kpis_batch(spark: SparkSession, batch: DataFrame, root: str,
                           host: str | None = DEFAULT_HOST) -> DataFrame:
    """Bring the stored daily KPI table up to date with ``batch``.

    A day's KPIs depend on that shard day alone, so only the day partitions in the
    batch are recomputed and overwritten; other days stay as they are.
    """
    def merge(new: DataFrame, _store: SnapshotStore) -> dict[str, DataFrame]:
        return {"table": daily_kpis(new, host).withColumn("part", F.col("event_date").cast("string"))}

    _apply(spark, batch, root, merge)
    return read_daily_kpis(spark, root)


def read_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily KPI table; without rows if no batch has given it any yet."""
    counts = ["total_users", "sessions", "users_with_add_to_cart", "users_with_view_cart", "users_with_begin_CheckOut",
              "users_with_transaction"]
    empty = spark.createDataFrame([], ", ".join(["event_date date", *[f"{c} bigint" for c in counts]]))
    table = SnapshotStore(spark, root).read("table")
    return empty if table is None else table.select(*empty.columns)


# --------------------------------------------------------------------------- error recovery

def apply_error_recovery_batch(spark: SparkSession, batch: DataFrame, root: str,
                               error_id: str = CHECKOUT_ERROR) -> DataFrame:
    """Update per-user first-error and last-purchase state with ``batch`` and republish
    the cohort table. The state is keyed by user, so history is never rescanned."""

    def merged(users: DataFrame) -> DataFrame:
        return users.groupBy("user_pseudo_id").agg(F.min("first").alias("first"), F.max("last_purchase_ts").alias("last_purchase_ts"))

    def merge(new: DataFrame, store: SnapshotStore) -> dict[str, DataFrame]:
        return {"users": _merged(store, "users", error_state(new, error_id, keep_all=True), "user_pseudo_id", merged)}

    users = _apply(spark, batch, root, merge).read("users")
    if users is None:  # no error and no purchase so far
        users = error_state(batch.limit(0), error_id, keep_all=True)
    return cohorts_from_state(users)


# --------------------------------------------------------------------------- orders

def _item_units() -> F.Column:
    q = F.filter(F.col("items.quantity"), lambda x: x.isNotNull())
    return F.when(F.size(q) > 0, F.aggregate(q, F.lit(0).cast("bigint"), lambda a, b: a + b))


def transaction_state(ev: DataFrame) -> DataFrame:
    """Per usable transaction id of purchase events: the first row (by time, then
    greatest revenue, then smallest user and market, NULLs last), last time, row count."""
    txn = valid_transaction()
    rev = F.col("ecommerce.purchase_revenue")
    user = F.col("user_pseudo_id")
    market = param_str("market_id")
    first = F.struct(
        F.col("event_timestamp").alias("ts"),
        rev.isNull().alias("rev_null"), (-rev).alias("neg_rev"),
        user.isNull().alias("user_null"), user.alias("user"),
        market.isNull().alias("market_null"), market.alias("market"),
        rev.alias("revenue"), _item_units().alias("item_units"))
    return (ev.filter((F.col("event_name") == "purchase") & txn.isNotNull())
              .groupBy(txn.alias("transaction_id"))
              .agg(F.min(first).alias("first"), F.max("event_timestamp").alias("last_ts"),
                   F.count("*").alias("times_reported")))


def transactions_from_state(state: DataFrame) -> DataFrame:
    return state.select("transaction_id", F.col("first.user").alias("user_pseudo_id"),
                        F.col("first.market").alias("market_id"), F.col("first.ts").alias("first_ts"), "last_ts",
                        F.col("first.revenue").alias("revenue"), F.col("first.item_units").alias("item_units"),
                        F.col("times_reported").cast("bigint").alias("times_reported"))


def apply_transactions_batch(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge the purchases of ``batch`` into the orders table keyed by transaction id.

    Re-sent purchases collapse onto their earliest row; revenue is never summed across
    them, while ``times_reported`` counts every row.
    """

    def merged(orders: DataFrame) -> DataFrame:
        return orders.groupBy("transaction_id").agg(F.min("first").alias("first"), F.max("last_ts").alias("last_ts"),
                                                    F.sum("times_reported").alias("times_reported"))

    def merge(new: DataFrame, store: SnapshotStore) -> dict[str, DataFrame]:
        return {"orders": _merged(store, "orders", transaction_state(new), "transaction_id", merged)}

    orders = _apply(spark, batch, root, merge).read("orders")
    return transactions_from_state(transaction_state(batch.limit(0)) if orders is None else orders)


# --------------------------------------------------------------------------- user profiles

def _profile_parts(ev: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    e = ev.filter(F.col("user_pseudo_id").isNotNull())
    market = param_str("market_id")
    profiles = (e.groupBy("user_pseudo_id")
                 .agg(F.min("event_timestamp").alias("first_seen_ts"), F.max("event_timestamp").alias("last_seen_ts"),
                      F.count("*").alias("events"),
                      F.max(F.when(market.isNotNull(), F.struct(F.col("event_timestamp").alias("ts"),
                                                                market.alias("market")))).alias("last_market")))
    sessions = (e.select("user_pseudo_id", param_int("ga_session_id").alias("sid"))
                 .filter(F.col("sid").isNotNull()).distinct())
    txns = (e.select("user_pseudo_id", valid_transaction().alias("txn"))
             .filter(F.col("txn").isNotNull()).distinct())
    return profiles, sessions, txns


def profiles_from_state(profiles: DataFrame, sessions: DataFrame, txns: DataFrame) -> DataFrame:
    s = sessions.groupBy("user_pseudo_id").agg(F.count("*").alias("sessions"))
    t = txns.groupBy("user_pseudo_id").agg(F.count("*").alias("transactions"))
    return (profiles.join(s, "user_pseudo_id", "left").join(t, "user_pseudo_id", "left")
            .select("user_pseudo_id", "first_seen_ts", "last_seen_ts", F.col("events").cast("bigint"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    F.col("last_market.market").alias("last_market_id")))


def apply_user_profiles_batch(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge ``batch`` into one profile row per user. Distinct sessions and transactions
    are kept as (user, id) pair tables so counts stay exact across batches."""

    def seen(profiles: DataFrame) -> DataFrame:
        return profiles.groupBy("user_pseudo_id").agg(F.min("first_seen_ts").alias("first_seen_ts"), F.max("last_seen_ts").alias("last_seen_ts"),
                                                      F.sum("events").alias("events"), F.max("last_market").alias("last_market"))

    def merge(new: DataFrame, store: SnapshotStore) -> dict[str, DataFrame]:
        merges = {"profiles": seen, "sessions": DataFrame.distinct, "transactions": DataFrame.distinct}
        tables = {name: checkpointed(_merged(store, name, delta, "user_pseudo_id", merged))
                  for (name, merged), delta in zip(merges.items(), _profile_parts(new))}
        # A bucket that the batch gives profiles but no new sessions or orders keeps those it has.
        touched = {r[0] for r in tables["profiles"].select("part").distinct().collect()}
        pairs = []
        for name in ("sessions", "transactions"):
            rewritten = {r[0] for r in tables[name].select("part").distinct().collect()}
            kept = store.read(name, touched - rewritten)
            rows = tables[name].drop("part")
            pairs.append(rows if kept is None else rows.unionByName(kept))
        return {**tables, "table": profiles_from_state(tables["profiles"].drop("part"), *pairs).withColumn("part", bucket("user_pseudo_id"))}

    table = _apply(spark, batch, root, merge).read("table")
    return profiles_from_state(*_profile_parts(batch.limit(0))) if table is None else table
