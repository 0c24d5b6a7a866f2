"""Running totals over groups too large to sort in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_chunk(hashed: str, bits: int = 10) -> Column:
    """The top bits of a 64-bit hash: chunks that follow each other in hash order."""
    return F.shiftright(hashed, 64 - bits)


def running_totals(rows: DataFrame, key: str, chunk: Column, order: list[str], values: dict[str, str]) -> DataFrame:
    """Add, for each ``new: value`` in ``values``, the sum of ``value`` over the rows of
    the same ``key`` that come earlier.

    Rows are ordered by ``chunk`` and then by ``order``.  Chunks are summed first, so
    each is sorted on its own and even a key that holds a third of all rows is spread.
    """
    rows = rows.withColumn("chunk", chunk)
    sums = rows.groupBy(key, "chunk").agg(*(F.sum(v).alias(new) for new, v in values.items()))
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(key, "chunk", *(F.coalesce(F.sum(new).over(earlier), F.lit(0)).alias(f"{new}_start")
                                         for new in values))
    within = Window.partitionBy(key, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(starts, [key, "chunk"])
            .withColumns({new: F.sum(v).over(within) - F.col(v) + F.col(f"{new}_start") for new, v in values.items()})
            .drop("chunk", *(f"{new}_start" for new in values)))
