"""Builders for small hand-made event rows in the export's nested shape."""

from __future__ import annotations

import datetime as dt

from ecomlens.sources import EVENT_SCHEMA

DAY = dt.date(2024, 9, 10)
HOST = "shop.example.com"
BASE_TS = 1_725_960_000_000_000  # 2024-09-10 09:20 UTC, in microseconds


def param(key, s=None, i=None, d=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": d}}


def item(item_id="A", name="Item A", category="Cat", variant="V", price=5.0, quantity=1, params=()):
    return {"item_id": item_id, "item_name": name, "item_brand": None, "item_variant": variant,
            "item_category": category, "price": price, "quantity": quantity, "item_params": list(params)}


def event(name, user="u1", sid=100, ts=0, day=DAY, shard=None, market="US", url=None, host=HOST,
          params=(), items=(), txn=None, revenue=None, with_session=True):
    ps = []
    if with_session and sid is not None:
        ps.append(param("ga_session_id", i=sid))
    if market is not None:
        ps.append(param("market_id", s=market))
    if url is not None:
        ps.append(param("page_location", s=url))
    ps.extend(params)
    ecommerce = None
    if txn is not None or revenue is not None:
        ecommerce = {"total_item_quantity": None, "purchase_revenue": revenue, "unique_items": None,
                     "transaction_id": txn}
    return {
        "event_date": day.strftime("%Y%m%d"), "event_timestamp": BASE_TS + ts, "event_name": name,
        "event_params": ps, "user_pseudo_id": user,
        "device": {"category": "desktop", "web_info": {"browser": "x", "hostname": host}},
        "ecommerce": ecommerce, "items": list(items), "shard_date": shard or day,
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
