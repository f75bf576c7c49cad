"""Reports on orders: each transaction id once, with its first purchase row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import event_day, param_double, param_str, session_key, trim_space, valid_transaction
from ecomlens.operators.ranks import with_rows_below
from ecomlens.plans.incremental import transaction_state, transactions_from_state

SECOND = 1_000_000
DAY = 86_400 * SECOND
# The shop's days start at this distance from UTC.
UTC_OFFSET = -5 * 3_600 * SECOND
CHANNEL = ["utm_source", "utm_medium", "utm_campaign"]


def orders(ev: DataFrame) -> DataFrame:
    """One row per transaction id: user, market, revenue and units of its first purchase row,
    first and last time, and how often it was reported."""
    return transactions_from_state(transaction_state(ev))


def shop_day(ts: Column | str) -> Column:
    """The shop's day of a time in microseconds."""
    return F.date_from_unix_date(F.floor((F.col(ts) if isinstance(ts, str) else ts) / DAY + UTC_OFFSET / DAY).cast("int"))


def session_channels(ev: DataFrame, sources: DataFrame) -> DataFrame:
    """(user_pseudo_id, session_id, start, channel) of the sessions that came from a known source.

    ``sources`` logs arrivals; a session's channel is its last arrival with a source.
    """
    clean = [F.nullif(F.lower(trim_space(c)), F.lit("")).alias(c) for c in CHANNEL]
    arrivals = sources.select("session_id", "source_id", *clean).filter("utm_source is not null and session_id is not null")
    channel = arrivals.groupBy("session_id").agg(F.max_by(F.struct(*CHANNEL), "source_id").alias("channel"))
    sessions = (ev.select("user_pseudo_id", session_key().alias("session_id"), "event_timestamp").filter("session_id is not null")
                  .groupBy("user_pseudo_id", "session_id").agg(F.min("event_timestamp").alias("start")))
    return sessions.join(channel, "session_id")


def channel_attribution(ev: DataFrame, sources: DataFrame, days: int = 30) -> DataFrame:
    """Orders and revenue credited to the channels that brought the buyer, per day and channel.

    The touches of an order are its user's sessions with a channel that started at most ``days``
    days before it. The last touch gets the credit in ``last_*``, the first in ``first_*``, and
    all share it in ``linear_*``. Orders without touches credit the channel of NULLs, so each day's
    credits sum to its orders. Orders meet sessions by user and period of ``days`` days, not a user's whole history.
    """
    period = days * DAY
    bought = orders(ev).select("transaction_id", "user_pseudo_id", "first_ts", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                               F.floor(F.col("first_ts") / period).alias("period"))
    own = F.floor(F.col("start") / period)
    touches = session_channels(ev, sources).withColumn("period", F.explode(F.array(own, own + 1)))
    near = (touches["start"] <= bought["first_ts"]) & (touches["start"] >= bought["first_ts"] - period)
    pairs = bought.join(touches, (bought["user_pseudo_id"] == touches["user_pseudo_id"]) & (bought["period"] == touches["period"]) & near, "left")
    order = Window.partitionBy("transaction_id")
    latest, earliest = F.struct(-F.col("start"), "session_id"), F.struct("start", "session_id")
    pairs = pairs.select("transaction_id", "first_ts", "revenue", "channel", latest.alias("latest"), earliest.alias("earliest"))
    share = pairs.select(shop_day("first_ts").alias("order_date"), "channel.*", "revenue",
                         (F.col("latest") == F.min("latest").over(order)).cast("int").alias("last"),
                         (F.col("earliest") == F.min("earliest").over(order)).cast("int").alias("first"),
                         (1 / F.count("*").over(order)).alias("linear"))
    credits = []
    for model, kind in (("last", "bigint"), ("first", "bigint"), ("linear", "double")):
        credits += [F.sum(model).cast(kind).alias(f"{model}_orders"), F.sum(F.col(model) * F.col("revenue")).alias(f"{model}_revenue")]
    return share.groupBy("order_date", *CHANNEL).agg(*credits)


def buyer_value_scores(ev: DataFrame) -> DataFrame:
    """Each buyer's orders, revenue and last order, with scores from 1 to 5 for recency, frequency and value.

    A score is 1 plus the number of fifths of all buyers that are strictly worse, so equal buyers
    have equal scores.
    """
    end = ev.agg(F.max("event_timestamp").alias("end"))
    buyers = (orders(ev).filter("user_pseudo_id is not null").groupBy("user_pseudo_id")
              .agg(F.count("*").alias("orders"), F.round(F.sum(F.coalesce("revenue", F.lit(0.0))), 2).alias("revenue"), F.max("first_ts").alias("last_order_ts")))
    for value in ("last_order_ts", "orders", "revenue"):
        buyers = with_rows_below(buyers, value, f"below_{value}")
    # One row each.
    buyers = buyers.join(F.broadcast(end), how="cross").join(F.broadcast(buyers.agg(F.count("*").alias("n"))), how="cross")

    def score(value: str, name: str) -> Column:
        return (1 + F.floor(5 * F.col(f"below_{value}") / F.col("n"))).cast("int").alias(name)

    return buyers.select("user_pseudo_id", "orders", "revenue", "last_order_ts",
                         F.floor((F.col("end") - F.col("last_order_ts")) / DAY).cast("int").alias("days_since_order"),
                         score("last_order_ts", "recency_score"), score("orders", "frequency_score"), score("revenue", "value_score"))


def revenue_reconciliation(ev: DataFrame) -> DataFrame:
    """The reports' revenue definitions side by side, per day and market as stored.

    Purchase rows count as often as they were delivered, on their event date; orders count
    once, on the day of their first row. A group that has only one of the two appears too.
    """
    purchases = ev.filter(F.col("event_name") == "purchase")
    revenue = F.col("ecommerce.purchase_revenue")
    sold = F.aggregate("items", F.lit(0.0), lambda total, i: total + F.coalesce(i["price"] * i["quantity"], F.lit(0.0)))
    measures = {"purchase_rows": F.lit(1), "ecommerce_revenue": revenue, "parameter_revenue": param_double("value"), "item_revenue": sold,
                "unidentified_revenue": F.when(valid_transaction().isNull(), revenue)}
    rows = purchases.select(event_day().alias("date"), param_str("market_id").alias("market_id"), *[c.alias(n) for n, c in measures.items()])
    once = orders(ev).select(shop_day("first_ts").alias("date"), "market_id", F.lit(1).alias("orders"), F.col("revenue").alias("order_revenue"))
    names = [*measures, "orders", "order_revenue"]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [rows, once])
    zero = {n: F.lit(0) if n in ("purchase_rows", "orders") else F.lit(0.0) for n in names}
    return both.groupBy("date", "market_id").agg(*[F.coalesce(F.sum(n), zero[n]).alias(n) for n in names])
