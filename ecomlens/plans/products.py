"""Reports on products: one clean record for each, and when buyers need them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.functions import param_int, param_str, trim_space, valid_transaction
from ecomlens.operators.ranks import medians
from ecomlens.sources import checkpointed

TEXTS = ["item_name", "item_brand", "item_category", "item_variant", "line_of_business"]
DAY = 86_400_000_000


def _text(value: Column | str) -> Column:
    """``value`` without surrounding white space; NULL if nothing is left."""
    return F.nullif(trim_space(value), F.lit(""))


def product_catalogue(ev: DataFrame) -> DataFrame:
    """One record per item id, from all the differing item data that events carry.

    Each attribute is the value on most of the product's items, the smallest of those equally
    frequent. The price is the latest positive one. ``name_spellings`` counts the different names.
    Catalogue numbers delivered as text count if they are whole numbers.

    Items are first counted per combination of raw values, of which there are few per product,
    so texts are cleaned once per combination.
    """
    item, params = F.col("item"), F.col("item.item_params")
    raw = {**{t: item[t] for t in TEXTS[:-1]}, "line_of_business": param_str("line_of_business", params),
           "sku": param_int("item_sku", params), "sku_text": param_str("item_sku", params)}
    price = item["price"]
    priced = F.when((price > 0) & (price < float("inf")), F.struct("event_timestamp", price.alias("price")))
    variants = (ev.select("event_timestamp", F.explode("items").alias("item"))
                  .groupBy(item["item_id"].alias("item_id"), *[c.alias(n) for n, c in raw.items()])
                  .agg(F.count("*").alias("n"), F.max(priced).alias("priced"), F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last")))
    digits = trim_space("sku_text")
    sku = F.coalesce("sku", F.when(digits.rlike(r"^[0-9]{1,18}\z"), digits.try_cast("bigint")))
    values = [F.struct(F.lit(t).alias("field"), F.lit(None).cast("bigint").alias("number"), _text(t).alias("text")) for t in TEXTS]
    values.append(F.struct(F.lit("item_sku").alias("field"), sku.alias("number"), F.lit(None).cast("string").alias("text")))
    span = [F.max("priced").alias("priced"), F.min("first").alias("first"), F.max("last").alias("last")]
    counted = (variants.select(_text("item_id").alias("item_id"), "n", "priced", "first", "last", F.explode(F.array(*values)).alias("value"))
                       .filter("item_id is not null").groupBy("item_id", "value").agg(F.sum("n").alias("n"), *span))
    known = F.coalesce("value.text", F.col("value.number").cast("string")).isNotNull()

    def usual(field: str) -> Column:
        return F.min(F.when(known & (F.col("value.field") == field), F.struct(-F.col("n"), "value.number", "value.text")))

    return counted.groupBy("item_id").agg(
        *[usual(t)["text"].alias(t) for t in TEXTS], usual("item_sku")["number"].alias("item_sku"), F.max("priced")["price"].alias("price"),
        F.count_if(known & (F.col("value.field") == "item_name")).alias("name_spellings"),
        F.min("first").alias("first_seen_ts"), F.max("last").alias("last_seen_ts"))


def ordered_items(ev: DataFrame) -> DataFrame:
    """(user_pseudo_id, item_id, ts) once for each item of an order, at the order's first time.

    An order is a user's transaction id, however often it was sent.
    """
    bought = ev.filter((F.col("event_name") == "purchase") & F.col("user_pseudo_id").isNotNull() & valid_transaction().isNotNull())
    order = bought.groupBy("user_pseudo_id", F.col("ecommerce.transaction_id").alias("id")).agg(
        F.min("event_timestamp").alias("ts"), F.array_distinct(F.flatten(F.collect_set("items.item_id"))).alias("items"))
    return order.select("user_pseudo_id", F.explode("items").alias("item_id"), "ts").filter("item_id is not null")


def reorder_due(ev: DataFrame, min_gaps: int = 3) -> DataFrame:
    """Each buyer's ordered items, the days after which the item is usually bought again, and whether they have passed.

    The usual time is the median of all buyers' gaps between orders of the item. Items with fewer
    than ``min_gaps`` gaps take the median over all items. Time runs to the latest event.

    Gaps are taken within days and then between a buyer's days, so a buyer with very many orders
    of one item is spread over tasks.
    """
    bought = ordered_items(ev).withColumn("day", F.floor(F.col("ts") / DAY))
    key = ["user_pseudo_id", "item_id"]
    in_day = bought.select("item_id", (F.col("ts") - F.lag("ts").over(Window.partitionBy(*key, "day").orderBy("ts"))).alias("gap"))
    days = checkpointed(bought.groupBy(*key, "day").agg(F.count("*").alias("orders"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    between = days.select("item_id", (F.col("first") - F.lag("last").over(Window.partitionBy(*key).orderBy("day"))).alias("gap"))
    gaps = checkpointed(in_day.union(between).filter("gap is not null"))
    of_item = medians(gaps, "gap", ["item_id"]).filter(F.col("n") >= min_gaps).select("item_id", F.col("median").alias("own"))
    # One row each.
    of_all = medians(gaps, "gap", []).select(F.col("median").alias("general"))
    end = ev.agg(F.max("event_timestamp").alias("end"))
    usual = F.coalesce("own", "general")
    return (days.groupBy(*key).agg(F.sum("orders").alias("orders"), F.max("last").alias("last_order_ts"))
                .join(of_item, "item_id", "left").join(F.broadcast(of_all), how="cross").join(F.broadcast(end), how="cross")
                .select(*key, "orders", "last_order_ts", (usual / DAY).alias("usual_days"),
                        F.coalesce(F.col("end") - F.col("last_order_ts") >= usual, F.lit(False)).alias("is_due")))
