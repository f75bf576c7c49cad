"""Abandoned carts, kept current from the event stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecomlens.functions import param_int
from ecomlens.operators import null_safe_join
from ecomlens.sources import SnapshotStore, bucket, checkpointed
from ecomlens.streaming.jobs import read_events_stream, start_stream

MINUTE = 60_000_000
KEYS = ["kind", "user_pseudo_id", "ga_session_id", "item_id"]
CARTS = "user_pseudo_id string, ga_session_id long, item_id string, units long, last_cart_ts long, last_event_ts long"
FACTS = "array<struct<kind:string,user_pseudo_id:string,ga_session_id:bigint,item_id:string,ts:bigint,cart_ts:bigint,units:bigint>>"


def _facts() -> Column:
    """What each event says: when its session was active, when the user bought, which units
    went into or out of the cart, and how late it is (``clock``)."""
    user, sid, ts, name = F.col("user_pseudo_id"), param_int("ga_session_id"), F.col("event_timestamp"), F.col("event_name")
    added = name == "add_to_cart"

    def fact(kind: str, when=None, user=user, sid=sid, item=F.lit(None).cast("string"), cart_ts=F.lit(None).cast("long"), units=F.lit(0).cast("long")):
        value = F.struct(F.lit(kind).alias("kind"), user.alias("user_pseudo_id"), sid.alias("ga_session_id"), item.alias("item_id"),
                         ts.alias("ts"), cart_ts.alias("cart_ts"), units.alias("units"))
        return value if when is None else F.when(when, value)

    nobody, no_session = F.lit(None).cast("string"), F.lit(None).cast("long")
    in_session = user.isNotNull() & sid.isNotNull()
    one_each = F.array(fact("clock", user=nobody, sid=no_session), fact("bought", user.isNotNull() & (name == "purchase"), sid=no_session),
                       fact("session", in_session, cart_ts=F.when(added, ts)))
    items = F.transform(F.filter("items", lambda i: i["item_id"].isNotNull()), lambda i: fact(
        "item", item=i["item_id"], units=F.when(added, 1).otherwise(-1) * F.coalesce(i["quantity"], F.lit(0))))
    moved = F.when(in_session & name.isin("add_to_cart", "remove_from_cart"), items).otherwise(F.array().cast(FACTS))
    return F.concat(one_each, moved)


def open_carts(state: DataFrame) -> DataFrame:
    """CARTS of all sessions whose user bought nothing after the last item was added."""
    def of(kind: str, *columns: str) -> DataFrame:
        return state.filter(F.col("kind") == kind).select(*columns)

    sessions = of("session", "user_pseudo_id", "ga_session_id", F.col("cart_ts").alias("last_cart_ts"), F.col("ts").alias("last_event_ts")).filter("last_cart_ts is not null")
    bought = of("bought", "user_pseudo_id", F.col("ts").alias("bought_ts"))
    items = of("item", "user_pseudo_id", "ga_session_id", "item_id", "units").filter("units > 0")
    return (items.join(sessions, ["user_pseudo_id", "ga_session_id"]).join(bought, "user_pseudo_id", "left")
                 .filter("bought_ts is null or bought_ts <= last_cart_ts").drop("bought_ts"))


def abandoned_carts_stream(spark: SparkSession, source: str, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the list of abandoned carts current as export files land in ``source``.

    Rows may land in any order and more than once; a row equal to an earlier one counts once. Streaming
    aggregates hold the times and units of each session. Each micro-batch merges those that changed
    into the buckets of their users in the store at ``output`` and lists these users' open carts anew, so
    a late purchase or removal withdraws what was listed. Both change in one commit, and totals
    replace totals, so a batch that runs again after a crash changes nothing. Read the list with ``read_abandoned_carts``.
    """
    ev = read_events_stream(spark, source)
    # Only the facts and the row's digest are sent to where repeated rows meet.
    once = ev.select(F.sha2(F.to_json(F.struct("*")), 256).alias("row"), _facts().alias("facts")).dropDuplicates(["row"])
    totals = once.select(F.explode("facts").alias("f")).filter("f is not null").select("f.*").groupBy(*KEYS).agg(F.max("ts").alias("ts"), F.max("cart_ts").alias("cart_ts"), F.sum("units").alias("units"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        store = SnapshotStore(batch.sparkSession, output)
        changed = checkpointed(batch.withColumn("part", bucket("user_pseudo_id")))
        stored = store.read("state", [r[0] for r in changed.select("part").distinct().collect()])
        state = changed
        if stored is not None:
            kept = null_safe_join(stored, changed.select(*KEYS), KEYS, "left_anti")
            state = checkpointed(kept.withColumn("part", bucket("user_pseudo_id")).unionByName(changed))
        carts = open_carts(state)
        # A bucket whose last cart is withdrawn is rewritten too, by a row that reading leaves out.
        marks = state.select("part").distinct().withColumn("last_event_ts", F.lit(None).cast("long"))
        store.commit({"state": state, "carts": carts.withColumn("part", bucket("user_pseudo_id")).unionByName(marks, allowMissingColumns=True)})

    return start_stream(totals, "update", checkpoint, publish, trigger)


def read_abandoned_carts(spark: SparkSession, output: str, idle_minutes: int = 30) -> DataFrame:
    """One row per item left in a cart whose session ended ``idle_minutes`` or more before the latest event."""
    store = SnapshotStore(spark, output)
    carts, state = store.read("carts"), store.read("state")
    if carts is None:
        return spark.createDataFrame([], CARTS).drop("last_event_ts")
    clock = state.filter("kind = 'clock'").agg(F.max("ts").alias("clock"))  # one row
    return (carts.join(F.broadcast(clock), F.col("last_event_ts") <= F.col("clock") - idle_minutes * MINUTE)
                 .select("user_pseudo_id", "ga_session_id", "item_id", "units", "last_cart_ts"))
