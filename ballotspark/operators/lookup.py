"""Joins against small lookup tables (electors, state codes, odds).

A lookup side is broadcast only after its row count is checked against a bound;
above the bound the join is left to the planner (sort-merge or adaptive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(lookup: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(lookup)`` if it has at most ``limit`` rows, else ``lookup``."""
    if lookup.limit(limit + 1).count() <= limit:
        return F.broadcast(lookup)
    return lookup
