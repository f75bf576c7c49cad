"""Short stand-ins for whole rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """SHA-256 digest of the ``columns`` of a row, nested ones included.

    Rows have equal digests if grouping by the columns would put them together: NULLs are equal,
    and so are 0.0 and -0.0.
    """
    text = F.to_json(F.struct(*columns))
    # A quote inside a string has a backslash before it, so this only finds numbers after a field's name.
    text = F.when(text.contains(":-0.0"), F.regexp_replace(text, r'(?<=[^\\]":)-0\.0(?=[,}])', "0.0")).otherwise(text)
    return F.unhex(F.sha2(text, 256))
