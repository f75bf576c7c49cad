"""Learned reports: session purchase propensity and daily revenue forecast.

Features and training sets are built with DataFrame aggregations; fitting uses Spark
MLlib, so both scale with the cluster. Models are saved under a caller-given folder
(the cluster's shared folder in production), together with the training range.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions import event_day, param_int, param_str, valid_transaction
from ecomlens.functions.urls import trim_space
from ecomlens.plans.funnels import session_attributes
from ecomlens.sources.sinks import checkpointed

# Events that reveal the outcome itself; features never look at them.
LEAKING_EVENTS = ["purchase", "add_payment_info", "add_shipping_info"]
# Event names counted per session as features.
FEATURE_EVENTS = ["page_view", "screen_view", "user_engagement", "scroll", "click", "view_item_list",
                  "view_search_results", "view_item", "add_to_cart", "remove_from_cart", "view_cart",
                  "begin_checkout", "site_error", "registration_step", "login", "session_start", "first_visit"]
DEFAULT_SPLIT = "2024-10-18"


def session_features(ev: DataFrame) -> DataFrame:
    """One row per session (user and session number, both set) with its start day,
    behavioural features from non-leaking events and the purchase label.

    The label is 1 when some row of the session has a usable transaction id; it is the
    only use of ``ecommerce`` fields.
    """
    rows = session_attributes(ev)
    name = F.col("event_name")
    clean = ~name.isin(LEAKING_EVENTS)
    url = param_str("page_location")
    feats = [F.count_if(clean & (name == n)).cast("double").alias(f"n_{n}") for n in FEATURE_EVENTS]
    return (rows.groupBy("user_pseudo_id", "ga_session_id")
            .agg(F.min(F.struct("event_timestamp", "event_date")).alias("_first"),
                 F.max(valid_transaction().isNotNull()).cast("double").alias("label"),
                 *feats,
                 F.count_if(clean).cast("double").alias("n_events"),
                 ((F.max(F.when(clean, F.col("event_timestamp"))) - F.min(F.when(clean, F.col("event_timestamp"))))
                  / F.lit(1e6)).alias("duration_s"),
                 F.pmod(F.floor(F.min(F.when(clean, F.col("event_timestamp"))) / 3_600_000_000), F.lit(24)).cast("double").alias("start_hour"),
                 F.count_distinct(F.when(clean, url)).cast("double").alias("n_pages"),
                 F.sum(F.when(clean, param_int("engagement_time_msec"))).cast("double").alias("engagement_ms"),
                 F.max(F.when(clean, param_int("ga_session_number"))).cast("double").alias("session_number"),
                 F.sum(F.when(clean & (name == "add_to_cart"), F.size("items"))).cast("double").alias("items_added"),
                 F.max(F.when(clean, F.upper(trim_space(param_str("market_id"))))).alias("market_id"),
                 F.max(F.when(clean, F.col("device.category"))).alias("device_category"))
            .withColumn("start_date", event_day(F.col("_first.event_date")))
            .drop("_first")
            .fillna(0.0))


def _numeric_features() -> list[str]:
    return [f"n_{n}" for n in FEATURE_EVENTS] + ["n_events", "duration_s", "n_pages", "engagement_ms",
                                                 "session_number", "items_added", "start_hour"]


def fit_propensity(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the session features. The trees have a bin for each market and device category."""
    train = train.fillna({"market_id": "", "device_category": ""})
    kinds = train.agg(F.greatest(F.count_distinct("market_id"), F.count_distinct("device_category"))).first()[0]
    stages = [
        StringIndexer(inputCol="market_id", outputCol="market_idx", handleInvalid="keep"),
        StringIndexer(inputCol="device_category", outputCol="device_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=_numeric_features() + ["market_idx", "device_idx"], outputCol="features",
                        handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, maxBins=max(32, kinds + 1), seed=seed),
    ]
    return Pipeline(stages=stages).fit(train)


def score_sessions(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    scored = model.transform(sessions.fillna({"market_id": "", "device_category": ""}))
    return scored.select("user_pseudo_id", "ga_session_id",
                         vector_to_array("probability")[1].alias("score"))


def session_purchase_propensity(ev: DataFrame, model_dir: str, split: str | dt.date = DEFAULT_SPLIT) -> DataFrame:
    """Score the sessions starting on or after ``split`` with their probability of a
    purchase, using a model trained only on sessions starting before it.

    The fitted pipeline is saved to ``model_dir`` (which must not hold a model yet) with
    a ``training.json`` note of its training range; labels of scored sessions are never
    read by the model.
    """
    split_day = dt.date.fromisoformat(str(split))
    # Fitting reads the training set several times (indexers, tree metadata, boosting
    # rounds) and scoring once more; compute the session features once.
    sessions = checkpointed(session_features(ev))
    train = sessions.filter(F.col("start_date") < F.lit(split_day))
    scored = sessions.filter(F.col("start_date") >= F.lit(split_day)).drop("label")
    model = fit_propensity(train)
    model.write().save(f"{model_dir}/model")
    rng = train.agg(F.min("start_date").alias("first"), F.max("start_date").alias("last"),
                    F.count("*").alias("sessions")).first()
    note = {"split": split_day.isoformat(), "first_start_date": str(rng["first"]),
            "last_start_date": str(rng["last"]), "training_sessions": rng["sessions"]}
    ev.sparkSession.createDataFrame([(json.dumps(note),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(f"{model_dir}/training.json")
    return score_sessions(model, scored)


# --------------------------------------------------------------------------- forecast

def daily_market_revenue(ev: DataFrame) -> DataFrame:
    """Purchase revenue per event day and market (NULL forming a group), each order counted
    once by its earliest row, so re-sent purchases do not double revenue. Purchases without
    a usable transaction id are left out."""
    txn = valid_transaction()
    first = (ev.filter((F.col("event_name") == "purchase") & txn.isNotNull())
               .groupBy(txn.alias("transaction_id"))
               .agg(F.min(F.struct("event_timestamp", F.col("event_date"),
                                   F.upper(trim_space(param_str("market_id"))).alias("market_id"),
                                   F.col("ecommerce.purchase_revenue").alias("revenue"))).alias("r")))
    return (first.groupBy(event_day(F.col("r.event_date")).alias("date"), F.col("r.market_id").alias("market_id"))
                 .agg(F.sum(F.coalesce(F.col("r.revenue"), F.lit(0.0))).alias("revenue")))


def daily_revenue_forecast(ev: DataFrame, horizon: int = 7, half_life: float = 112.0) -> DataFrame:
    """Forecast each market's purchase revenue for the ``horizon`` days after its history.

    History is every event day of ``ev``; a day weighs half as much as one ``half_life``
    days later. Model: a level (weighted mean daily revenue, days without a purchase counting
    as zero) times a weekday factor (the weekday's weighted mean divided by the level, shrunk
    halfway towards 1; 1 for a weekday that the history lacks). An empty log gives no rows.
    Output: market_id, date, forecast_revenue, level, weekday_factor, history_end.
    """
    span = ev.agg(F.min(event_day()).alias("first"), F.max(event_day()).alias("last")).first()
    last = F.lit(span["last"]).cast("date")
    # Total weight of the calendar days of each weekday, Sunday first as in Spark's dayofweek.
    weights = [0.0] * 7
    for age in range((span["last"] - span["first"]).days + 1 if span["last"] else 0):
        weights[(span["last"] - dt.timedelta(days=age)).isoweekday() % 7] += 0.5 ** (age / half_life)
    weighted = F.col("revenue") * F.pow(F.lit(0.5), F.date_diff(last, F.col("date")) / F.lit(half_life))
    means = [F.try_divide(F.coalesce(F.sum(F.when(F.dayofweek("date") == day + 1, weighted)), F.lit(0.0)), F.lit(weight))
             for day, weight in enumerate(weights)]
    markets = (daily_market_revenue(ev).filter("date is not null").groupBy("market_id")
               .agg(F.try_divide(F.sum(weighted), F.lit(sum(weights))).alias("level"), F.array(*means).alias("means")))
    share = F.try_divide(F.get("means", F.dayofweek("date") - 1), F.col("level"))
    return (markets.withColumn("date", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))))
                   .withColumn("weekday_factor", 0.5 + 0.5 * F.coalesce(share, F.lit(1.0)))
                   .select("market_id", "date", (F.col("level") * F.col("weekday_factor")).alias("forecast_revenue"),
                           "level", "weekday_factor", last.alias("history_end")))
