"""Session, transaction and day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ecomlens.functions.params import param_int

NOT_SET = "(not set)"


def session_key(sep: str = "", user: Column | str = "user_pseudo_id",
                session_id: Column | None = None) -> Column:
    """User id followed by ``sep`` and the text of the session number.

    NULL when either part is NULL (``concat`` semantics). Reports differ on the
    separator: most use none, the item/session report uses ``':'``.
    """
    u = F.col(user) if isinstance(user, str) else user
    sid = param_int("ga_session_id") if session_id is None else session_id
    parts = [u, F.lit(sep), sid.cast("string")] if sep else [u, sid.cast("string")]
    return F.concat(*parts)


def valid_transaction(txn: Column | str = "ecommerce.transaction_id") -> Column:
    """The transaction id when it is usable (non-NULL and not '(not set)'), else NULL."""
    t = F.col(txn) if isinstance(txn, str) else txn
    return F.when(t != F.lit(NOT_SET), t)


def event_day(col: Column | str = "event_date") -> Column:
    """Parse a ``yyyyMMdd`` day string to a date (NULL when malformed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, "yyyyMMdd")
