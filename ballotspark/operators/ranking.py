"""Ranking within groups and deterministic top-k.

Used on aggregated tallies (a few rows per state), never on raw ballots, so the
window partitions stay small whatever the skew of the ballots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "position") -> DataFrame:
    """Add 1, 2, 3... within each group by ``order`` (distinct positions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group; Spark plans this as a group limit."""
    ranked = rank_within(df, keys, order, "_rank")
    return ranked.where(F.col("_rank") <= n).drop("_rank")
