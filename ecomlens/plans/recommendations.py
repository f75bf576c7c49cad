"""Products to recommend to each user, learned from what all users looked at and bought."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.operators.ranks import with_rows_below
from ecomlens.sources import checkpointed

DEFAULT_SPLIT = dt.date(2024, 10, 18)
INTEREST = ["view_item", "add_to_cart", "purchase"]


def known_items(ev: DataFrame) -> DataFrame:
    """(user_pseudo_id, item_id, since, strength) for the items that users viewed, added or bought.

    ``since`` is the first shard day, ``strength`` the number of these three that happened.
    """
    seen = ev.filter(F.col("event_name").isin(INTEREST) & F.col("user_pseudo_id").isNotNull())
    kinds = [F.max((F.col("event_name") == n).cast("float")) for n in INTEREST]
    return (seen.select("user_pseudo_id", "event_name", "shard_date", F.explode("items.item_id").alias("item_id")).filter("item_id is not null")
                .groupBy("user_pseudo_id", "item_id").agg(F.min("shard_date").alias("since"), reduce(lambda a, b: a + b, kinds).alias("strength")))


def numbered(known: DataFrame) -> DataFrame:
    """``known`` with ``user`` and ``item``, whole numbers from 0 for each id, as the factorisation needs."""
    for column, number in (("user_pseudo_id", "user"), ("item_id", "item")):
        ids = with_rows_below(known.select(column).distinct(), column, number).withColumn(number, F.col(number).cast("int"))
        known = known.join(ids, column)
    return checkpointed(known)


def unknown_items(known: DataFrame, k: int, *lists: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """(user, item_rank, item): the first ``k`` items that are new to the user, from each of ``lists`` in turn.

    Each list is a function of (users, n) that gives each user's first n items, as an array ``items``. A user who knows m items
    needs a list of k + m, so users are served in classes by m: short lists for most, long ones for few.
    """
    users = checkpointed(known.groupBy("user").agg(F.collect_list("item").alias("known")))
    most = users.agg(F.max(F.size("known"))).first()[0] or 0
    found, low, high = [], 0, 16
    while not found or low < most:
        group = users.filter((F.size("known") > low) & (F.size("known") <= high))
        offers = group
        for i, best in enumerate(lists):
            offers = offers.join(best(group.select("user"), k + high), "user").withColumn(f"new{i}", F.array_except("items", "known")).drop("items")
        turns = F.flatten(F.transform(F.arrays_zip(*[f"new{i}" for i in range(len(lists))]), lambda t: F.array(*[t[f"new{i}"] for i in range(len(lists))])))
        found.append(offers.select("user", F.posexplode(F.slice(F.array_distinct(F.array_compact(turns)), 1, k)).alias("place", "item")))
        low, high = high, high * 4
    return reduce(DataFrame.union, found).select("user", (F.col("place") + 1).alias("item_rank"), "item")


def by_taste(model: ALSModel) -> Callable[[DataFrame, int], DataFrame]:
    """Lists by the factors learned for each user and item."""
    return lambda users, n: model.recommendForUserSubset(users, n).select("user", F.col("recommendations.item").alias("items"))


def by_popularity(known: DataFrame) -> Callable[[DataFrame, int], DataFrame]:
    """The same list for everyone: the items that most users know, the smaller id first among equals."""
    def best(users: DataFrame, n: int) -> DataFrame:
        top = known.groupBy("item").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "item").limit(n)
        ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("order"), "item")))
        return users.join(F.broadcast(top.agg(ranked["item"].alias("items"))), how="cross")  # one row
    return best


def hits(offers: DataFrame, later: DataFrame) -> int:
    """How many users later met an item offered to them."""
    return offers.join(later, ["user", "item"], "left_semi").select("user").distinct().count()


def learned(known: DataFrame, rank: int, alpha: float = 1.0, reg: float = 0.1) -> ALSModel:
    """Factors of users and items from implicit interest."""
    return ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, alpha=alpha, regParam=reg, maxIter=8, seed=7).fit(known)


def product_recommendations(ev: DataFrame, model_dir: str, split: dt.date = DEFAULT_SPLIT, k: int = 10,
                            ranks: tuple[int, ...] = (2, 8), check_days: int = 14) -> DataFrame:
    """Up to ``k`` items per user that others know and they don't, best first, learned from shards before ``split``.

    Half of a user's items come from the factors learned for them, half from what most users know.
    The number of factors is the one of ``ranks`` with most hits on the last ``check_days`` days before
    ``split``, for models that haven't seen these days. ``model_dir`` receives the fitted ``factors`` and a table
    ``training`` with the range learned from and the hits of each rank and of the plain popular list.
    """
    known = numbered(known_items(ev.filter(F.col("shard_date") < F.lit(split))))
    spark, first = ev.sparkSession, known.agg(F.min("since")).first()[0]
    if first is None:
        return spark.createDataFrame([], "user_pseudo_id string, item_rank int, item_id string")
    cut = F.lit(split - dt.timedelta(days=check_days))
    early, late = known.filter(F.col("since") < cut), known.filter(F.col("since") >= cut)
    plain, tried = None, {ranks[0]: None}
    if not early.isEmpty():
        plain = hits(unknown_items(early, k, by_popularity(early)), late)
        tried = {rank: hits(unknown_items(early, k, by_popularity(early), by_taste(learned(early, rank))), late) for rank in ranks}
    chosen = max(tried, key=lambda rank: tried[rank] or 0)
    model = learned(known, chosen)
    model.save(f"{model_dir}/factors")
    training = [(first, split, rank, rank == chosen, found, plain) for rank, found in tried.items()]
    spark.createDataFrame(training, "first_day date, before_day date, rank int, chosen boolean, hits long, plain_hits long").write.parquet(f"{model_dir}/training")
    return (unknown_items(known, k, by_popularity(known), by_taste(model))
            .join(known.select("user", "user_pseudo_id").distinct(), "user").join(known.select("item", "item_id").distinct(), "item")
            .select("user_pseudo_id", "item_rank", "item_id"))
