"""Writers for result tables and the ballot store.

Result tables are replaced whole on every run (``overwrite``), so repeated runs
leave exactly one copy of the latest result.  The ballot store is appended to
and never de-duplicated.  Both return the table as read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: Sequence[str] | None = None, **options) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back."""
    writer = df.write.format(fmt).mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: Sequence[str] | None = None, **options) -> DataFrame:
    """Append ``df`` to the table at ``path`` (no de-duplication) and read the
    whole table back."""
    writer = df.write.format(fmt).mode("append").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    return reader.load(path)
