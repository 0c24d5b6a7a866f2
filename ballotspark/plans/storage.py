"""Storage round trips: ingesting documents, exporting JSON Lines, and
replacing result tables.

The ballot store keeps the nested layout and is only appended to; result
tables are replaced whole.  Writes go through Spark's commit protocol, so a
failed task or executor never leaves half a file in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotspark.operators.flatten import flatten_all
from ballotspark.schema import BALLOT_SCHEMA, FLAT_FIELDS
from ballotspark.sources.sinks import append_table, overwrite_table
from ballotspark.sources.tables import scan_documents


def ingest_ballot_documents(spark: SparkSession, location: str, store: str,
                            fmt: str = "parquet", **options) -> DataFrame:
    """Read delivered documents with the declared schema (no inference) and
    append them unchanged to the ballot store at ``store``.

    Returns the whole store, flattened to the 17 columns.
    """
    docs = scan_documents(spark, location, fmt, BALLOT_SCHEMA, **options)
    stored = append_table(docs.select([f.name for f in BALLOT_SCHEMA.fields]), store)
    return flatten_all(stored)


def export_ballots_json(ballots: DataFrame, folder: str) -> DataFrame:
    """Write the ballots as JSON Lines (one nested document per line, UTF-8)
    and return the folder read back with the declared schema, flattened."""
    docs = ballots.select([f.name for f in BALLOT_SCHEMA.fields])
    docs.write.mode("overwrite").option("encoding", "UTF-8").json(folder)
    back = ballots.sparkSession.read.schema(BALLOT_SCHEMA).option("mode", "FAILFAST").json(folder)
    return flatten_all(back)


def overwrite_result_table(result: DataFrame, path: str, times: int = 2) -> DataFrame:
    """Write ``result`` to the table at ``path`` ``times`` times, each write
    replacing the previous content; return the table as read back."""
    if times < 1:
        raise ValueError("times must be at least 1")
    back = None
    for _ in range(times):
        back = overwrite_table(result, path)
    return back


# Reference SQL (DuckDB): the stored ballots flattened to the 17 columns.
_FLAT_SELECT = ", ".join(
    f"{p.replace('election.type', 'election.\"type\"').replace('election.year', 'election.\"year\"')} AS {n}"
    for n, p in FLAT_FIELDS.items())
INGEST_BALLOT_DOCUMENTS_SQL = f"SELECT {_FLAT_SELECT} FROM ballots"
EXPORT_BALLOTS_JSON_SQL = INGEST_BALLOT_DOCUMENTS_SQL
