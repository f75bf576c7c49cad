"""Declared schemas of the raw export and of the taxonomy tables.

The export is read with this schema instead of an inferred one, so that a missing
column or a changed type fails at read time, and so that the day-partition column
``shard_date`` is a date even when it comes from ``shard_date=...`` folder names.
"""

from pyspark.sql import types as T

PARAM_VALUE_TYPE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

PARAM_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE_TYPE),
]))

ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_brand", T.StringType()),
    T.StructField("item_variant", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("item_params", PARAM_TYPE),
]))

EVENT_SCHEMA = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", PARAM_TYPE),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("web_info", T.StructType([
            T.StructField("browser", T.StringType()),
            T.StructField("hostname", T.StringType()),
        ])),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ])),
    T.StructField("items", ITEM_TYPE),
    T.StructField("shard_date", T.DateType()),
])

BRAND_RULES_SCHEMA = T.StructType([
    T.StructField("rule_order", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("brand", T.StringType()),
])

CATEGORY_SLUGS_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("master_category", T.StringType()),
])
