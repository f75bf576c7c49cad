"""Typed lookups into the repeated key/value parameter arrays.

Parameters are stored as ``array<struct<key, value: struct<string_value, int_value,
float_value, double_value>>>``. A key may repeat inside one event; every lookup takes
the first element in array order. A missing key, or a value stored in another slot,
gives NULL. Lookups are positional (``array_position`` over the key array), so they
are code-generated, read only the needed fields and never explode the array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLOTS = {
    "s": "string_value",
    "i": "int_value",
    "f": "float_value",
    "d": "double_value",
}


def _arr(params: Column | str) -> Column:
    return F.col(params) if isinstance(params, str) else params


def _position(key: str, params: Column | str) -> Column:
    """0-based index of the first element keyed ``key`` (-1 when absent).

    ``params.key`` is the array of keys (a plain field extraction, no lambda), so the
    lookup is code-generated and the Parquet scan reads only the key and slot fields.
    """
    return (F.array_position(_arr(params)["key"], F.lit(key)) - 1).cast("int")


def first_param(key: str, params: Column | str = "event_params") -> Column:
    """The first parameter struct whose key equals ``key``; NULL if there is none."""
    return F.get(_arr(params), _position(key, params))


def _slot(key: str, slot: str, params: Column | str) -> Column:
    return F.get(_arr(params)["value"][_SLOTS[slot]], _position(key, params))


def param_str(key: str, params: Column | str = "event_params") -> Column:
    """String slot of the first ``key`` parameter."""
    return _slot(key, "s", params)


def param_int(key: str, params: Column | str = "event_params") -> Column:
    """Integer slot of the first ``key`` parameter."""
    return _slot(key, "i", params)


def param_double(key: str, params: Column | str = "event_params") -> Column:
    """Double slot of the first ``key`` parameter."""
    return _slot(key, "d", params)


def has_param_key(key: str, params: Column | str = "event_params") -> Column:
    """True when some element has ``key``; never NULL."""
    return F.coalesce(F.array_contains(_arr(params)["key"], F.lit(key)), F.lit(False))


def has_param_string(key: str, value: str, params: Column | str = "event_params") -> Column:
    """True when some element keyed ``key`` holds exactly ``value`` in its string slot.

    Unlike the lookups above this looks at every element with the key, not only the
    first one. Never NULL.
    """
    return F.coalesce(
        F.exists(
            _arr(params),
            lambda p: (p["key"] == F.lit(key)) & (p["value"]["string_value"] == F.lit(value)),
        ),
        F.lit(False),
    )


def has_repeated_key(params: Column | str = "event_params") -> Column:
    """True when some non-NULL key occurs more than once in the array."""
    keys = F.filter(_arr(params)["key"], lambda k: k.isNotNull())
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))
