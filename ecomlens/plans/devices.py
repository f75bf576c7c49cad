"""Audience splits of the funnel: by device and browser, and by whether the user signed in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import session_key, valid_transaction

# Output column -> event name of each counted step.
DEVICE_STEPS = {
    "view_item_users": "view_item",
    "add_to_cart_users": "add_to_cart",
    "begin_checkout_users": "begin_checkout",
}


def device_funnel(ev: DataFrame) -> DataFrame:
    """Per shard day, device category and browser (as stored, NULL being a group of its
    own): distinct users, distinct sessions (user and session number both set), users
    with a view_item, add_to_cart and begin_checkout event, and users with a usable
    transaction id on any event. A user seen on two devices counts in both groups.

    Events are first rolled up to one row per (day, device, browser, user) with step
    flags and that user's session count, so the final aggregation reads one row per
    user rather than per event.
    """
    name = F.col("event_name")
    keys = ["date", "device_category", "browser"]
    per_user = (ev.select(F.col("shard_date").alias("date"),
                          F.col("device.category").alias("device_category"),
                          F.col("device.web_info.browser").alias("browser"),
                          F.col("user_pseudo_id").alias("user"),
                          session_key().alias("S"),
                          *[(name == F.lit(n)).alias(c) for c, n in DEVICE_STEPS.items()],
                          valid_transaction().isNotNull().alias("purchase_users"))
                  .groupBy(*keys, "user")
                  .agg(F.count_distinct("S").alias("sessions"),
                       *[F.bool_or(c).alias(c) for c in [*DEVICE_STEPS, "purchase_users"]]))
    user = F.col("user").isNotNull()
    return (per_user.groupBy(*keys)
                    .agg(F.count("user").alias("total_users"),
                         F.sum(F.when(user, F.col("sessions")).otherwise(F.lit(0))).alias("sessions"),
                         *[F.count_if(user & F.col(c)).alias(c) for c in [*DEVICE_STEPS, "purchase_users"]]))


def login_conversion(ev: DataFrame) -> DataFrame:
    """Per shard day and sign-in segment ('Logged In' when the user has a login event that
    day, else 'Not Logged In'): users, users with a usable transaction id that day, and
    their share. Rows without a user id are left out.

    One aggregate per (day, user) first, then one per (day, segment), so a very active
    user is a single row before the second shuffle.
    """
    name = F.col("event_name")
    per_user = (ev.filter(F.col("user_pseudo_id").isNotNull())
                  .groupBy(F.col("shard_date").alias("date"), "user_pseudo_id")
                  .agg(F.bool_or(name == "login").alias("_login"),
                       F.bool_or(valid_transaction().isNotNull()).alias("_buy")))
    segment = F.when(F.col("_login"), F.lit("Logged In")).otherwise(F.lit("Not Logged In"))
    return (per_user.groupBy("date", segment.alias("login_segment"))
                    .agg(F.count("*").alias("users"), F.count_if("_buy").alias("purchasing_users"))
                    .withColumn("purchase_rate", F.col("purchasing_users") / F.col("users")))
