"""Routes through the shop and how often they end in a purchase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import param_int
from ecomlens.sources import checkpointed

STEPS = ["view_item_list", "view_search_results", "view_item", "add_to_cart", "remove_from_cart", "view_cart", "begin_checkout",
         "site_error", "registration_step", "login"]
SESSION = ["user_pseudo_id", "sid"]
# Up to so many paths of one length are sent to every task; more are joined by a shuffle.
BROADCAST_PATHS = 100_000


def purchase_paths(ev: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Sequences of steps found in at least ``min_percent`` of all sessions, with their purchase rate.

    A session contains a path if it has the path's steps in this order at rising times, whatever
    lies between; what follows its first purchase doesn't count. ``lift`` compares the path's purchase rate with that of
    all sessions. Two neighbouring steps of a path are never equal.

    Paths grow by one step at a time. Only frequent ones are extended, since no longer path is in more
    sessions than its beginning, and a session keeps just the earliest time at which it completes a path.
    """
    name, ts = F.col("event_name"), F.col("event_timestamp")
    rows = ev.select("user_pseudo_id", param_int("ga_session_id").alias("sid"), ts.alias("ts"), name.alias("step")).dropna(subset=SESSION)
    sessions = checkpointed(rows.groupBy(*SESSION).agg(F.min(F.when(F.col("step") == "purchase", F.col("ts"))).alias("bought")))
    total, buying = sessions.agg(F.count("*"), F.count("bought")).first()
    steps = checkpointed(rows.filter(F.col("step").isin(STEPS)).distinct().join(sessions, SESSION)
                             .filter("bought is null or ts < bought").select(*SESSION, "step", "ts", F.col("bought").isNotNull().alias("buys")))
    following = steps.select(*SESSION, F.col("step").alias("next"), F.col("ts").alias("next_ts"))
    reached = steps.groupBy(*SESSION, "buys", "step", F.col("step").alias("path")).agg(F.min("ts").alias("ts"))
    found = []
    while True:
        reached = checkpointed(reached)
        counts = reached.groupBy("path").agg(F.count("*").alias("sessions"), F.count_if("buys").alias("buying_sessions"))
        counts = checkpointed(counts.filter(100 * F.col("sessions") >= min_percent * total))
        found.append(counts)
        n = counts.count()
        if not n:
            break
        frequent = counts.select("path")
        reached = (reached.join(F.broadcast(frequent) if n <= BROADCAST_PATHS else frequent, "path", "left_semi")
                          .join(following, SESSION).filter("next_ts > ts and next != step")
                          .groupBy(*SESSION, "buys", F.col("next").alias("step"), F.concat_ws(" > ", "path", "next").alias("path"))
                          .agg(F.min("next_ts").alias("ts")))
    rate = F.col("buying_sessions") / F.col("sessions")
    return reduce(DataFrame.union, found).select("path", "sessions", "buying_sessions", rate.alias("purchase_rate"),
                                                 (rate / F.lit(buying / total if buying else None).cast("double")).alias("lift"))
