"""A ballot store that can be updated: one nested document per ``_id``.

The store is split into parts by a hash of ``_id``.  A merge reads and replaces
only the parts that its documents fall into; the others are neither read nor
shuffled.  The number of parts is chosen when the store is created (aim at a few
gigabytes a part) and is kept in its folder names.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotspark.operators.feed import with_parse
from ballotspark.schema import BALLOT_SCHEMA
from ballotspark.sources.tables import read_if_written

FIELDS = [f.name for f in BALLOT_SCHEMA.fields]
STORE_SCHEMA = T.StructType(BALLOT_SCHEMA.fields + [T.StructField("parts", T.IntegerType()),
                                                    T.StructField("part", T.IntegerType())])


SLICES = 16                 # of each part, so that large parts are spread over tasks


def place(docs: DataFrame, parts: int) -> DataFrame:
    """Bring each document's rows together in the part that they belong to.  The columns ``PLACE`` say
    where; grouping by them and ``_id`` moves nothing again, so each row is shuffled only once."""
    number = F.pmod(F.xxhash64("_id"), F.lit(parts * SLICES))
    return docs.withColumns({"parts": F.lit(parts), "part": F.pmod(number, F.lit(parts)).cast("int"),
                             "slice": F.floor(number / parts).cast("int")}).repartition("part", "slice")


PLACE = ["part", "slice"]


def newest_documents(docs: DataFrame, parts: int, newer: DataFrame | None = None) -> DataFrame:
    """One document of each ``_id``, from ``newer`` if it has one, with the part that it belongs to."""
    both = docs.select(*FIELDS, F.lit(1).alias("age"))
    if newer is not None:
        both = both.unionByName(newer.select(*FIELDS, F.lit(0).alias("age")))
    first = F.row_number().over(Window.partitionBy(*PLACE, "_id").orderBy("age"))
    return place(both, parts).withColumn("first", first).where("first = 1").select(*FIELDS, "parts", "part")


def _write(docs: DataFrame, path: str, parts: int, newer: DataFrame | None = None) -> None:
    """Replace the parts that ``docs`` and ``newer`` fall into and leave the others alone."""
    (newest_documents(docs, parts, newer).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("parts", "part").parquet(path))


def create_store(ballots: DataFrame, path: str, newer: DataFrame | None = None, parts: int = 32) -> None:
    """Write the store from ``ballots``, keeping one of the copies of each document.  Documents in
    ``newer`` (one per ``_id``) take the place of those with the same id."""
    _write(ballots, path, parts, newer)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, in the layout of the ballots; empty if there is no store."""
    return read_if_written(spark, path, STORE_SCHEMA).select(*FIELDS)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with the part that each lies in."""
    return read_if_written(spark, path, STORE_SCHEMA)


def latest_documents(feed: DataFrame) -> DataFrame:
    """Per ``_id``, the document of the parsed feed record with the highest offset."""
    rest = [F.col(f"doc.{name}") for name in FIELDS if name != "_id"]
    latest = (with_parse(feed).where(F.col("reason").isNull() & F.col("doc._id").isNotNull())
              .groupBy(F.col("doc._id").alias("_id"))
              .agg(F.max_by(F.struct(*rest), F.col("feed_offset")).alias("r")))
    return latest.select("_id", "r.*")


def merge_documents(docs: DataFrame, path: str) -> None:
    """Put ``docs`` (one per ``_id``) into the store: known ids are replaced, new ones added.

    Merging the same documents again leaves the same store, so a merge that was cut
    short is simply run again.
    """
    spark = docs.sparkSession
    stored = read_if_written(spark, path, STORE_SCHEMA)
    first = stored.select("parts").first()
    if first is None:
        create_store(docs, path)
        return
    parts = first.parts
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        number = F.pmod(F.xxhash64("_id"), F.lit(parts)).cast("int")
        touched = [r.part for r in docs.select(number.alias("part")).distinct().collect()]   # at most ``parts``
        if touched:
            _write(stored.where(F.col("part").isin(touched)), path, parts, docs)
    finally:
        docs.unpersist()
