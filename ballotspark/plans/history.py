"""Every version of every ballot, with the time during which it was in force.

The history is stored by a hash of ``_id``.  In each part, the versions still in force stand
apart from those that a later one has replaced.  An update reads and rewrites only the versions in
force, and adds the ones it closes as new folders; older history is neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotspark.operators.feed import parsed_records
from ballotspark.operators.flatten import flatten_all
from ballotspark.plans.ballot_store import PLACE, place
from ballotspark.plans.feed import PARSED_FEED_SQL, STORED_SQL
from ballotspark.schema import FLAT_FIELDS, FLAT_SCHEMA
from ballotspark.sources.tables import read_if_written

FIELDS = [name for name in FLAT_FIELDS if name != "_id"]
COLUMNS = ["_id", "version", "valid_from", "valid_to", *FIELDS]
# ``last_offset`` and ``last_received`` cover all records of the document, repeated ones too.
STORED_SCHEMA = T.StructType(FLAT_SCHEMA.fields + [
    T.StructField("version", T.LongType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("last_offset", T.LongType()),
    T.StructField("last_received", T.TimestampType()),
    T.StructField("parts", T.IntegerType()), T.StructField("part", T.IntegerType()),
    T.StructField("closed_in", T.IntegerType())])
OPEN = 0        # ``closed_in`` of versions in force; updates count from 1


def version_records(feed: DataFrame) -> DataFrame:
    """The feed records that may make a new version."""
    return parsed_records(feed).where(F.col("_id").isNotNull()).select(
        "_id", *FIELDS, F.col("feed_offset").alias("last_offset"), F.col("received_at").alias("last_received"))


def extend_history(open_versions: DataFrame, records: DataFrame, parts: int) -> DataFrame:
    """The versions in force and all that follow from ``records``, in the columns of the stored history.
    Copies of a version in force count once.

    A record that repeats the version before it makes no new one.  Records that the document has
    already seen, by their offset, change nothing.
    """
    both = place(open_versions.select("_id", *FIELDS, "version", "valid_from", "last_offset", "last_received").unionByName(
        records, allowMissingColumns=True), parts)
    whole = Window.partitionBy(*PLACE, "_id")
    order = whole.orderBy("last_offset")
    known = F.max(F.when(F.col("version").isNotNull(), F.col("last_offset"))).over(whole)
    both = (both.withColumn("known", known)
            .where(F.col("version").isNotNull() | F.col("known").isNull() | (F.col("last_offset") > F.col("known"))))
    document = F.struct(*FIELDS)
    repeats = (F.row_number().over(order) > 1) & (F.col("version").isNotNull() | document.eqNullSafe(F.lag(document).over(order)))
    versions = (both.withColumns({
        "repeats": repeats,
        "valid_from": F.when(F.col("version").isNotNull(), F.col("valid_from")).otherwise(F.max("last_received").over(order)),
        "newest_offset": F.max("last_offset").over(whole), "newest_received": F.max("last_received").over(whole)})
        .where(~F.col("repeats")))
    first = F.coalesce(F.max("version").over(whole), F.lit(1))
    return (versions.withColumns({"version": first + F.row_number().over(order) - 1, "valid_to": F.lead("valid_from").over(order),
                                  "last": F.lead("last_offset").over(order).isNull()})
            .select("_id", *FIELDS, F.col("version").cast("long").alias("version"), "valid_from", "valid_to",
                    F.col("newest_offset").alias("last_offset"), F.col("newest_received").alias("last_received"), "last", "parts", "part"))


def first_versions(ballots: DataFrame) -> DataFrame:
    """The stored ballots as versions in force since ever."""
    return flatten_all(ballots).withColumns({
        "version": F.lit(1).cast("long"), "valid_from": F.lit(None).cast("timestamp"),
        "last_offset": F.lit(-1).cast("long"), "last_received": F.lit(None).cast("timestamp")})


def update_history(spark: SparkSession, path: str, feed: DataFrame, ballots: DataFrame | None = None, parts: int = 32) -> None:
    """Add ``feed`` to the history at ``path``.  The first update starts it from ``ballots`` and sets the
    number of parts.  Later records must have higher offsets; records added twice change nothing."""
    stored = read_if_written(spark, path, STORED_SCHEMA)
    known = stored.agg(F.max("closed_in"), F.max("parts")).first()      # both stand in folder names
    if known[0] is None:
        if ballots is None:
            raise ValueError(f"no history at {path} and no ballots to start it from")
        current, run = first_versions(ballots), 1
    else:
        current, run, parts = stored.where(F.col("closed_in") == OPEN), known[0] + 1, known[1]
    rows = extend_history(current, version_records(feed), parts)
    (rows.withColumn("closed_in", F.when(F.col("last"), OPEN).otherwise(run)).drop("last")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("parts", "part", "closed_in").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions, one row each."""
    return read_if_written(spark, path, STORED_SCHEMA).select(*COLUMNS)


def ballots_as_of(history: DataFrame, moment) -> DataFrame:
    """The flat ballot store as it was at ``moment`` (a datetime or timestamp column)."""
    at = moment if isinstance(moment, F.Column) else F.lit(moment)
    in_force = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(in_force).select(*FLAT_FIELDS)


# Reference SQL (DuckDB).
_FIELDS = ", ".join(FIELDS)
BALLOT_HISTORY_SQL = "WITH " + PARSED_FEED_SQL + ", " + STORED_SQL + f""",
b AS (SELECT _id, {_FIELDS}, -1 AS o, NULL::TIMESTAMPTZ AS r FROM stored
      UNION ALL SELECT _id, {_FIELDS}, feed_offset, received_at FROM parsed WHERE _id IS NOT NULL),
m AS (SELECT *, max(r) OVER w AS valid_from, row_number() OVER w AS n,
        lag(struct_pack({", ".join(f"{f} := {f}" for f in FIELDS)})) OVER w AS before FROM b WINDOW w AS (PARTITION BY _id ORDER BY o)),
k AS (SELECT * FROM m WHERE n = 1 OR before IS DISTINCT FROM struct_pack({", ".join(f"{f} := {f}" for f in FIELDS)}))
SELECT _id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to, {_FIELDS}
FROM k WINDOW w AS (PARTITION BY _id ORDER BY o)"""
