"""Ballot predicates, shares and the deterministic ranking order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotspark.schema import VALIDITY

# The only validity flag that makes a ballot count; case and blanks matter.
VALID_FLAG = "Yes"


def is_valid(flag: Column | str = VALIDITY) -> Column:
    """True when the validity flag is exactly ``Yes``.

    A NULL flag gives NULL, which filters and conditional counts treat as
    false; the plain equality is what Parquet filter pushdown understands.
    """
    c = F.col(flag) if isinstance(flag, str) else flag
    return c == F.lit(VALID_FLAG)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``, dividing first, unrounded; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100)


def top_order(count_col: str = "votes", name_col: str = "party") -> list[Column]:
    """Descending count, then name in ascending code-point order, NULL last.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    return [F.col(count_col).desc(), F.col(name_col).asc_nulls_last()]
