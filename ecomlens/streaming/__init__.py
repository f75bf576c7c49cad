"""Structured Streaming versions of the daily reports."""

from ecomlens.streaming.carts import abandoned_carts_stream, read_abandoned_carts
from ecomlens.streaming.jobs import (
    daily_kpis_stream,
    error_recovery_stream,
    item_cart_volume_stream,
    read_events_stream,
)

__all__ = ["abandoned_carts_stream", "read_abandoned_carts", "daily_kpis_stream", "error_recovery_stream", "item_cart_volume_stream", "read_events_stream"]
