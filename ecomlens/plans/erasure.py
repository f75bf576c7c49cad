"""Stored copies of the event and arrival logs from which users can be erased for good.

The store keeps a list of the users erased so far, as hashes, and leaves them out of every
later delivery. Each commit switches all tables at once, so readers see the logs before an erasure
or after it. Erased rows still lie in the store's ``former_folders()`` until the caller deletes those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.sources import SnapshotStore, bucket, checkpointed
from ecomlens.sources.snapshots import PART

EVENTS, SOURCES = "ga_events", "session_sources"
_USERS, _LEDGER = "erased_users", "ledger"
_LEDGER_COLUMNS = "table_name string, shard_date date, rows_delivered long, rows_erased long"


def _hashed(user: Column | str) -> Column:
    return F.sha2(user, 256)


def _part(table: str) -> Column:
    return F.col("shard_date").cast("string") if table == EVENTS else F.coalesce(bucket("session_id"), F.lit("0"))


def erased_sessions(sources: DataFrame, users: DataFrame) -> DataFrame:
    """The distinct session ids that are an erased user's id followed by digits alone.

    Where the id ends and the digits begin is open, so each end that fits the length of some
    erased id is looked up.
    """
    lengths = [r[0] for r in users.select("length").distinct().collect()]  # at most the longest id's length
    session = F.col("session_id")
    digits = F.length(F.regexp_extract(session, r"[0-9]*\z", 0))
    fits = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: (n < F.length(session)) & (n >= F.length(session) - digits))
    ids = sources.filter(session.isNotNull()).select("session_id").distinct().select("session_id", F.explode(fits).alias("length"))
    ids = ids.select("session_id", _hashed(F.substring(session, F.lit(1), F.col("length"))).alias("user_hash"))
    return ids.join(users, "user_hash", "left_semi").select("session_id").distinct()


def _split(table: str, rows: DataFrame, users: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``rows`` without those of ``users``, and those of ``users``."""
    if users is None:
        return rows, rows.limit(0)
    if table == EVENTS:
        match = _hashed(rows["user_pseudo_id"]) == users["user_hash"]
    else:
        users = checkpointed(erased_sessions(rows, users)).withColumnRenamed("session_id", "erased_id")
        match = rows["session_id"] == users["erased_id"]
    return rows.join(users, match, "left_anti"), rows.join(users, match, "left_semi")


def _shard(table: str) -> Column:
    return (F.col("shard_date") if table == EVENTS else F.lit(None)).cast("date").alias("shard_date")


def _ledger(store: SnapshotStore) -> DataFrame:
    """One row per delivered shard of the events, and one for the arrivals."""
    kept = store.read(_LEDGER)
    return store.spark.createDataFrame([], _LEDGER_COLUMNS) if kept is None else kept


def deliver(store: SnapshotStore, table: str, rows: DataFrame) -> None:
    """Store whole shards of the events, or the whole log of arrivals, without the users erased so far.

    A shard delivered again replaces its former rows.
    """
    kept, erased = _split(table, rows, store.read(_USERS))
    shard = _shard(table)
    counts = [part.groupBy(shard).agg(F.count("*").alias(name)) if table == EVENTS else part.agg(F.count("*").alias(name)).select(shard, name)
              for part, name in ((rows, "rows_delivered"), (erased, "rows_erased"))]
    new = counts[0].join(counts[1].withColumnRenamed("shard_date", "_shard"), F.col("shard_date").eqNullSafe(F.col("_shard")), "left")
    new = checkpointed(new.select(F.lit(table).alias("table_name"), "shard_date", "rows_delivered", F.coalesce("rows_erased", F.lit(0)).alias("rows_erased")))
    former = _ledger(store)
    same = (former["table_name"] == new["table_name"]) & former["shard_date"].eqNullSafe(new["shard_date"])
    ledger = former.join(new, same, "left_anti").union(new)
    replaced = [str(r[0]) for r in new.select("shard_date").collect()] if table == EVENTS else store.parts(SOURCES)
    store.commit({table: kept.withColumn(PART, _part(table)), _LEDGER: ledger.withColumn(PART, F.lit("all"))}, cleared={table: replaced})


def erase_users(store: SnapshotStore, user_ids: DataFrame) -> None:
    """Erase the users in the first column of ``user_ids`` from the stored logs and all later deliveries.

    Only the stored days and buckets that hold rows of these users are rewritten.
    """
    user = F.col(user_ids.columns[0])
    asked = checkpointed(user_ids.filter(user.isNotNull()).select(_hashed(user).alias("user_hash"), F.length(user).alias("length")).distinct())
    known = store.read(_USERS)
    every = asked if known is None else known.union(asked).distinct()
    tables, cleared, ledger = {_USERS: every.withColumn(PART, F.lit("all"))}, {}, _ledger(store)
    for table in (EVENTS, SOURCES):
        stored = store.read(table)
        if stored is None:
            continue
        hits = checkpointed(_split(table, stored, asked)[1].groupBy(_part(table).alias(PART), _shard(table)).agg(F.count("*").alias("hits")))
        cleared[table] = [r[0] for r in hits.select(PART).collect()]  # at most one per day or bucket
        if not cleared[table]:
            continue
        tables[table] = _split(table, store.read(table, cleared[table]), asked)[0].withColumn(PART, _part(table))
        found = hits.groupBy(F.col("shard_date").alias("_shard")).agg(F.sum("hits").alias("hits"))
        ledger = (ledger.join(found, (F.col("table_name") == table) & F.col("shard_date").eqNullSafe(F.col("_shard")), "left")
                        .withColumn("rows_erased", F.col("rows_erased") + F.coalesce("hits", F.lit(0))).drop("_shard", "hits"))
    store.commit({**tables, _LEDGER: ledger.withColumn(PART, F.lit("all"))}, cleared=cleared)


def audit(store: SnapshotStore) -> DataFrame:
    """Rows delivered, erased and kept, per shard of the events and for the arrivals; no user ids.

    Kept rows are counted in the stored tables. Raises an error if they don't add up with the others.
    """
    kept = store.spark.createDataFrame([], "_table string, _shard date, rows_kept long")
    for table in (EVENTS, SOURCES):
        rows = store.read(table)
        if rows is not None:
            kept = kept.union(rows.groupBy(_shard(table)).agg(F.count("*").alias("rows_kept")).select(F.lit(table), "shard_date", "rows_kept"))
    same = (F.col("table_name") == F.col("_table")) & F.col("shard_date").eqNullSafe(F.col("_shard"))
    rows = checkpointed(_ledger(store).join(kept, same, "left").select("table_name", "shard_date", "rows_delivered", "rows_erased",
                                                                      F.coalesce("rows_kept", F.lit(0)).alias("rows_kept")))
    wrong = rows.filter("rows_erased + rows_kept != rows_delivered").limit(5).collect()
    if wrong:
        raise ValueError(f"erased and kept rows differ from those delivered: {wrong}")
    return rows
