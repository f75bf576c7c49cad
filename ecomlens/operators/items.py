"""One row per element of an event's item array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecomlens.functions.params import param_int, param_str

# Item columns exposed by item_rows, as expressions over the exploded ``item`` struct.
ITEM_FIELDS = {
    "item_id": lambda: F.col("item.item_id"),
    "item_name": lambda: F.col("item.item_name"),
    "item_brand": lambda: F.col("item.item_brand"),
    "item_variant": lambda: F.col("item.item_variant"),
    "item_category": lambda: F.col("item.item_category"),
    "price": lambda: F.col("item.price"),
    "quantity": lambda: F.col("item.quantity"),
    "item_sku": lambda: param_int("item_sku", "item.item_params"),
    "line_of_business": lambda: param_str("line_of_business", "item.item_params"),
    "add_to_cart_type": lambda: param_str("add_to_cart_type", "item.item_params"),
}


def item_rows(df: DataFrame, fields: list[str], keep_empty: bool = False,
              index_col: str | None = None, items_col: str = "items") -> DataFrame:
    """Explode ``items_col`` into one row per element and add the requested item fields.

    Every other column of ``df`` is carried along. With ``keep_empty`` an event whose
    array is empty or NULL keeps one row with NULL item fields (an outer lateral join);
    otherwise such events produce no rows. ``index_col`` names a 0-based position column.
    """
    carried = [c for c in df.columns if c != items_col]
    gen = F.posexplode_outer if keep_empty else F.posexplode
    exploded = df.select(*carried, gen(items_col).alias("_item_pos", "item"))
    cols = {name: ITEM_FIELDS[name]() for name in fields}
    if index_col:
        cols[index_col] = F.col("_item_pos").cast("int")
    return exploded.withColumns(cols).drop("item", "_item_pos")
