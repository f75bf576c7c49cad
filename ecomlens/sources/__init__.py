"""Schemas, readers and writers for the event export and its lookup tables."""

from ecomlens.sources.schema import (
    EVENT_SCHEMA,
    BRAND_RULES_SCHEMA,
    CATEGORY_SLUGS_SCHEMA,
    PARAM_TYPE,
    ITEM_TYPE,
)
from ecomlens.sources.tables import Tables, read_events, day_range
from ecomlens.sources.sinks import (
    replace_table,
    overwrite_days,
    publish_table,
    shared_dir,
    read_or_none,
    checkpointed,
)
from ecomlens.sources.snapshots import SnapshotStore, bucket

__all__ = [
    "SnapshotStore",
    "bucket",
    "EVENT_SCHEMA",
    "BRAND_RULES_SCHEMA",
    "CATEGORY_SLUGS_SCHEMA",
    "PARAM_TYPE",
    "ITEM_TYPE",
    "Tables",
    "read_events",
    "day_range",
    "replace_table",
    "overwrite_days",
    "publish_table",
    "shared_dir",
    "read_or_none",
    "checkpointed",
]
