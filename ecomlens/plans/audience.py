"""User-level reports: retention cohorts and time to first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import event_day, param_int, valid_transaction


def week_start(day: F.Column) -> F.Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_retention_cohorts(ev: DataFrame) -> DataFrame:
    """Users grouped by the week of their first activity, counted active in each later week.

    Works on distinct (user, week) pairs, so a very active user contributes one row
    per week after map-side combining.
    """
    weeks = (ev.filter(F.col("user_pseudo_id").isNotNull())
               .select("user_pseudo_id", week_start(event_day()).alias("week"))
               .filter(F.col("week").isNotNull())
               .distinct())
    cohort = weeks.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    active = (weeks.join(cohort, "user_pseudo_id")
                   .select("cohort_week",
                           (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"))
                   .groupBy("cohort_week", "week_number").agg(F.count("*").alias("active_users")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_number", "cohort_users", "active_users")


def time_to_first_purchase(ev: DataFrame) -> DataFrame:
    """Per buying user: first activity, first purchase with a usable transaction id, the
    seconds between them and the sessions started up to the purchase."""
    e = ev.filter(F.col("user_pseudo_id").isNotNull())
    buy = (F.col("event_name") == "purchase") & valid_transaction().isNotNull()
    users = (e.groupBy("user_pseudo_id")
              .agg(F.min("event_timestamp").alias("first_seen_ts"),
                   F.min(F.when(buy, F.col("event_timestamp"))).alias("first_purchase_ts"))
              .filter(F.col("first_purchase_ts").isNotNull()))
    per_session = (e.select("user_pseudo_id", param_int("ga_session_id").alias("sid"), "event_timestamp")
                    .filter(F.col("sid").isNotNull())
                    .groupBy("user_pseudo_id", "sid").agg(F.min("event_timestamp").alias("_first")))
    before = (per_session.join(users.select("user_pseudo_id", "first_purchase_ts"), "user_pseudo_id")
                         .filter(F.col("_first") <= F.col("first_purchase_ts"))
                         .groupBy("user_pseudo_id").agg(F.count("*").alias("sessions_before_purchase")))
    return (users.join(before, "user_pseudo_id", "left")
                 .select("user_pseudo_id", "first_seen_ts", "first_purchase_ts",
                         F.floor((F.col("first_purchase_ts") - F.col("first_seen_ts")) / F.lit(1_000_000))
                          .cast("bigint").alias("seconds_to_purchase"),
                         F.coalesce("sessions_before_purchase", F.lit(0)).cast("bigint")
                          .alias("sessions_before_purchase")))
