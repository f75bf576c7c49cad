"""Column expressions shared by every report."""

from ecomlens.functions.digests import row_digest
from ecomlens.functions.params import (
    first_param,
    param_str,
    param_int,
    param_double,
    has_param_key,
    has_param_string,
    has_repeated_key,
)
from ecomlens.functions.sessions import session_key, valid_transaction, event_day
from ecomlens.functions.urls import (
    base_url,
    page_path,
    trim_space,
    rx,
)

__all__ = [
    "first_param",
    "param_str",
    "param_int",
    "param_double",
    "has_param_key",
    "has_param_string",
    "has_repeated_key",
    "row_digest",
    "session_key",
    "valid_transaction",
    "event_day",
    "base_url",
    "page_path",
    "trim_space",
    "rx",
]
