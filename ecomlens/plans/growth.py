"""The user base over time: who is active, new, back or gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import param_str, trim_space
from ecomlens.operators.joins import null_safe_join

ACTIVE = ["user_engagement", "session_start"]
MEASURES = ["active_1d", "active_7d", "active_28d", "new_users", "returned_users", "lapsed_users"]
MONTH = 28


def user_base_growth(ev: DataFrame) -> DataFrame:
    """Distinct active users per day and market over 1, 7 and 28 days, and how the 28-day number changes.

    Users are new on their first active day, return after at least 28 days away, and lapse once their last
    activity lies 28 days back. Rows with market NULL are the whole shop, where a user of
    several markets counts once. Each market has a row for every day from its first to the shop's last.

    A user's active day adds them to a window's count until the window or their next active day ends that
    stay, so each day yields a few changes, and running sums of these give all counts.
    """
    market = F.nullif(F.upper(trim_space(param_str("market_id"))), F.lit(""))
    seen = (ev.filter(F.col("event_name").isin(ACTIVE) & F.col("user_pseudo_id").isNotNull())
              .select("user_pseudo_id", "shard_date", market.alias("market_id")).distinct()
              .select("user_pseudo_id", F.col("shard_date").alias("date"), F.explode(F.array_distinct(F.array("market_id", F.lit(None)))).alias("market_id"))
              .distinct())
    order = Window.partitionBy("market_id", "user_pseudo_id").orderBy("date")
    days = seen.select("market_id", "date", F.lag("date").over(order).alias("before"), F.lead("date").over(order).alias("after"))

    def change(date: Column, when: Column | None = None, **by: int) -> Column:
        made = F.struct(date.alias("date"), *[F.lit(by.get(m, 0)).alias(m) for m in MEASURES])
        return made if when is None else F.when(when, made)

    date, before, after = F.col("date"), F.col("before"), F.col("after")
    ends = [change(F.least(F.date_add(date, n), after), **{f"active_{n}d": -1}) for n in (1, 7, MONTH)]
    changes = F.array(change(date, active_1d=1, active_7d=1, active_28d=1), *ends,
                      change(date, before.isNull(), new_users=1),
                      change(date, F.date_diff(date, before) > MONTH, returned_users=1),
                      change(F.date_add(date, MONTH), after.isNull() | (F.date_diff(after, date) > MONTH), lapsed_users=1))
    sums = (days.select("market_id", F.explode(F.array_compact(changes)).alias("c")).select("market_id", "c.*")
                .groupBy("market_id", "date").agg(*[F.sum(m).alias(m) for m in MEASURES]))
    # One row per market, and one in all.
    spans = seen.groupBy("market_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = (spans.select("market_id", "first").join(F.broadcast(spans.agg(F.max("last").alias("last"))), how="cross")
                     .select(F.explode(F.sequence("first", "last")).alias("date"), "market_id"))
    so_far = Window.partitionBy("market_id").orderBy("date")
    return (null_safe_join(calendar, sums, ["date", "market_id"]).fillna(0, MEASURES)
            .select("date", "market_id", *[F.sum(m).over(so_far).alias(m) for m in MEASURES[:3]], *MEASURES[3:]))
