"""URL parts, text cleaning and portable regular expressions.

Patterns in this package follow RE2 semantics, where ``.`` stops only at ``\\n`` and
``$`` is the end of the text. :func:`rx` adapts such a pattern to Java's engine:
the ``d`` flag restricts line terminators to ``\\n`` and ``$`` becomes ``\\z``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the ASCII controls, NEL and every space/line/paragraph separator.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def rx(pattern: str, ignore_case: bool = False) -> str:
    """Translate an RE2-style pattern to an equivalent Java pattern."""
    java = re.sub(r"(?<!\\)\$", r"\\z", pattern)
    flags = "d" + ("i" if ignore_case else "")
    return f"(?{flags}){java}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_pattern() -> str:
    """Java pattern of the white space that :func:`trim_space` strips."""
    return "^" + _WS + "+|" + _WS + r"+\z"


def trim_space(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(_c(col), trim_pattern(), "")


def base_url(col: Column | str) -> Column:
    """The URL up to (not including) its first '?' or '#'."""
    return F.regexp_extract(_c(col), r"^[^?#]*", 0)


def page_path(col: Column | str) -> Column:
    """Path of a URL: what follows ``http(s)://<host>`` up to '?' or '#'.

    The pattern is an unanchored search; '/' when it does not match or the URL is NULL.
    The path may be empty (a bare host).
    """
    found = F.get(F.regexp_extract_all(_c(col), F.lit(r"https?://[^/]+([^?#]*)"), 1), 0)
    return F.coalesce(found, F.lit("/"))
