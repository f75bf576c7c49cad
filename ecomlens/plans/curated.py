"""The curated event store: each event once, text and slots normalised, stored by event day.

Reports that read it need not repeat the cleaning. Rows that can't have happened as delivered
are kept apart with the reason, and an audit shows that no delivered row got lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecomlens.functions import event_day, first_param, param_int, param_str, trim_space
from ecomlens.functions.sessions import NOT_SET
from ecomlens.operators.marks import marked
from ecomlens.sources import EVENT_SCHEMA, SnapshotStore, checkpointed

# What makes a row the event it is: all but the shard that delivered it.
IDENTITY = [c for c in EVENT_SCHEMA.names if c != "shard_date"]
COLUMNS = ["event_day", "shard_date", "event_timestamp", "event_name", "user_pseudo_id", "ga_session_id", "hostname", "market_id",
           "page_location", "value_amount", "transaction_id", "purchase_revenue"]


def _text(value: Column) -> Column:
    """``value`` without surrounding white space; NULL if nothing is left."""
    return F.nullif(trim_space(value), F.lit(""))


def _normalised() -> dict[str, Column]:
    value = first_param("value")["value"]
    return {
        "ga_session_id": param_int("ga_session_id"),
        "hostname": F.lower(_text(F.col("device.web_info.hostname"))),
        "market_id": F.upper(_text(param_str("market_id"))),
        "page_location": _text(param_str("page_location")),
        "value_amount": F.coalesce(value["double_value"], value["float_value"], value["int_value"].cast("double")),
        "transaction_id": F.nullif(_text(F.col("ecommerce.transaction_id")), F.lit(NOT_SET)),
        "purchase_revenue": F.col("ecommerce.purchase_revenue"),
    }


def quarantine_reason() -> Column:
    """Why a row can't be an event of its day; NULL for good rows."""
    return (F.when(event_day().isNull(), "no valid event day")
             .when(F.col("shard_date") < event_day(), "delivered before its event day"))


def events_once(events: DataFrame) -> DataFrame:
    """One row per event, with the first shard and all copies of its rows.

    A hash of each row finds those that may repeat. Only they are sent to be compared as a whole;
    the others stay in the task that reads them.
    """
    hashed = events.withColumn("hash", F.xxhash64(*IDENTITY))
    repeated = checkpointed(hashed.groupBy("hash").agg(F.count("*").alias("rows")).filter("rows > 1").select("hash"))
    rows = marked(hashed, repeated, ["hash"]).drop("hash")
    merged = rows.filter("marked").groupBy(*IDENTITY).agg(F.min("shard_date").alias("shard_date"), F.sum("copies").alias("copies"))
    return rows.filter("not marked").select(merged.columns).unionAll(merged)


def curate_events(spark: SparkSession, batch: DataFrame, root: str) -> SnapshotStore:
    """Add the whole shards of ``batch`` to the store under ``root``; those it has already change nothing.

    The store has the tables ``events`` (by event day: the delivered columns with params and items,
    the normalised ones, the first ``shard_date``, and ``copies``, the rows that delivered the event),
    ``quarantine`` (by shard: the delivered columns and ``reason``) and ``deliveries`` (by shard:
    rows per event day). Only days that the batch has events of are rewritten.
    """
    store = SnapshotStore(spark, root)
    applied = store.applied()
    new = batch.filter(~F.col("shard_date").isin(applied)) if applied else batch
    rows = new.withColumns({"event_day": event_day(), "reason": quarantine_reason()})
    counts = checkpointed(rows.groupBy("shard_date", "event_day", F.col("reason").isNull().alias("good")).agg(F.count("*").alias("rows")))
    # One row per shard and event day, so the lists are short.
    shards = [r[0] for r in counts.select("shard_date").distinct().collect()]
    days = [str(r[0]) for r in counts.filter("good").select("event_day").distinct().collect()]
    if not shards:
        return store
    events = rows.filter("reason is null").select(*IDENTITY, "shard_date", F.lit(1).cast("long").alias("copies"))
    stored = store.read("events", days)
    if stored is not None:
        events = events.unionByName(stored.select(events.columns))
    events = events_once(events)
    by_shard = F.col("shard_date").cast("string").alias("part")
    store.commit({
        "events": events.withColumns({"event_day": event_day(), "part": event_day().cast("string"), **_normalised()}),
        "quarantine": rows.filter("reason is not null").select(*EVENT_SCHEMA.names, "reason", by_shard),
        "deliveries": counts.select("shard_date", "event_day", "rows", by_shard),
    }, shards, in_place=["events"])
    return store


def audit(store: SnapshotStore) -> DataFrame:
    """Per event day: rows delivered, kept as events, repeated and quarantined, and ``missing``,
    which is 0 unless rows got lost or were counted twice. Rows without a valid day share a NULL day."""
    parts = []
    measures = {"events": {"kept": F.lit(1), "repeated": F.col("copies") - 1}, "quarantine": {"quarantined": F.lit(1)}, "deliveries": {"delivered": F.col("rows")}}
    for table, sums in measures.items():
        rows = store.read(table)
        if rows is not None:
            day = event_day() if table == "quarantine" else F.col("event_day")
            parts.append(rows.groupBy(day.alias("event_day")).agg(*[F.sum(c).alias(name) for name, c in sums.items()]))
    names = ["delivered", "kept", "repeated", "quarantined"]
    every = store.spark.createDataFrame([], ", ".join(["event_day date", *[f"{n} long" for n in names]]))
    for part in parts:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = every.groupBy("event_day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
    return totals.withColumn("missing", F.expr("delivered - kept - repeated - quarantined"))


def curated_events(store: SnapshotStore) -> DataFrame:
    """The events of the store, one row each, with their normalised columns.

    Raises an error if the audit finds a day whose rows don't add up.
    """
    wrong = audit(store).filter("missing != 0").limit(5).collect()
    if wrong:
        raise ValueError(f"kept, repeated and quarantined rows differ from those delivered: {wrong}")
    events = store.read("events")
    if events is None:  # nothing delivered yet
        events = store.spark.createDataFrame([], EVENT_SCHEMA).withColumns({"event_day": event_day(), **_normalised()})
    return events.select(*COLUMNS)
