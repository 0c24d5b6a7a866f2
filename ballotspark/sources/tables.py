"""Scans of the ballot store, the feed and named tables under a root folder.

Tables are Parquet by default (``<root>/<name>.parquet``).  Any Spark source
can be used for the ballot store by passing ``format`` and options; the nested
ballot schema is declared, never inferred, unless ``schema=None`` is given for
JSON.  A document-store connector can be named as the format if its jar is on
the classpath; only Parquet and JSON Lines are exercised by the tests.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotspark.schema import BALLOT_SCHEMA, FEED_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the named table ``<root>/<name>.<fmt>`` (an earlier job's output or
    a lookup table)."""
    if fmt == "parquet":
        return spark.read.parquet(table_path(root, name))
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")


def scan_results(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read an earlier job's result table; this is how jobs chain."""
    return read_table(spark, root, name, fmt)


@dataclass(frozen=True)
class StoredTable:
    """Where a table is kept and how: any format Spark can read and write, with its options."""

    location: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return scan_documents(spark, self.location, self.fmt, schema, **self.options)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Replace the table with ``rows`` and read it back."""
        rows.write.format(self.fmt).options(**self.options).mode("overwrite").save(self.location)
        return self.read(rows.sparkSession, rows.schema)


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``; empty when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def scan_documents(spark: SparkSession, location: str, fmt: str = "parquet",
                   schema: StructType | None = BALLOT_SCHEMA, **options) -> DataFrame:
    """Full scan of a nested ballot document collection.

    With the declared schema, Parquet scans read only the leaves a query uses, stored
    fields that it lacks are ignored, and fields that a file lacks are NULL.
    ``schema=None`` lets Spark infer it (JSON only; slow on large inputs).
    """
    reader = spark.read.format(fmt).options(**options)
    return (reader if schema is None else reader.schema(schema)).load(location)


def read_ballots(spark: SparkSession, root: str) -> DataFrame:
    """The ballot store ``<root>/ballots.parquet``."""
    return scan_documents(spark, table_path(root, "ballots"))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The tabulator feed ``<root>/ballot_feed.parquet`` as a bounded table."""
    return spark.read.parquet(table_path(root, "ballot_feed")).select(
        [f.name for f in FEED_SCHEMA.fields])
