"""Finding the ballots in which two copies of a ballot store differ, with a hash tree.

Each store has a summary: a hash of every field of every document, in leaves by a hash of ``_id``,
and a tree of digests over the leaves.  A comparison walks down both trees from the root, follows only
nodes whose digests differ, and reads only the leaves that it ends in.  A summary remembers the files it
was made from, so bringing it up to date rereads only the parts of the store that have new files.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotspark.operators.flatten import project_nested
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.operators.reuse import materialize
from ballotspark.plans.feed import STORED_SQL, UPSERT_FEED_CORRECTIONS_SQL
from ballotspark.schema import FLAT_FIELDS
from ballotspark.sources.tables import read_if_written

FANOUT = 16
DEPTH = 2                   # levels below the root, so 256 leaves; take 3 for billions of ballots
FOLDERS = 32                # of a summary; as many as an updatable store has parts, by the same hash
PATHS = sorted(path for path in FLAT_FIELDS.values() if path != "_id")
HASHES = [f"f{i}" for i in range(len(PATHS))]      # columns of their own, since many fields have few values
DOCUMENTS = T.StructType([T.StructField("_id", T.StringType()), *[T.StructField(name, T.LongType()) for name in HASHES],
                          T.StructField("leaf", T.IntegerType()), T.StructField("part", T.IntegerType())])
CHANGED_LIMIT = 4_000_000   # so many changed documents are looked up without moving the summaries
NODES = T.StructType([T.StructField("level", T.IntegerType()), T.StructField("node", T.IntegerType()),
                      T.StructField("digest", T.ArrayType(T.LongType()))])
SOURCES = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("file", T.StringType())])


def _hashed(docs: DataFrame, leaves: int) -> DataFrame:
    """``_id, leaf, part`` and ``HASHES``: one 64-bit hash per field, 0 for NULL, in the order of ``PATHS``."""
    flat = project_nested(docs, {"_id": "_id"} | dict(zip(HASHES, PATHS, strict=True)))
    hashes = [F.when(F.col(name).isNull(), F.lit(0)).otherwise(F.xxhash64(name)).alias(name) for name in HASHES]
    return (flat.select("_id", *hashes)
            .withColumns({name: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int") for name, n in (("leaf", leaves), ("part", FOLDERS))}))


def _tree(leaves: DataFrame, depth: int) -> DataFrame:
    """All nodes above and including ``leaves`` (``node, digest``).  A digest covers the node's children in order."""
    level = leaves.select(F.lit(depth).alias("level"), "node", "digest")
    nodes = level
    for above in range(depth - 1, -1, -1):
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))         # at most FANOUT
        level = (level.groupBy(F.floor(F.col("node") / FANOUT).cast("int").alias("above")).agg(children.alias("c"))
                 .select(F.lit(above).alias("level"), F.col("above").alias("node"),
                         F.array(F.xxhash64(F.lit(1), "c"), F.xxhash64(F.lit(2), "c")).alias("digest")))
        nodes = nodes.union(level)
    return nodes


def _files(store: DataFrame) -> tuple[dict[int, set[str]], int]:
    """The store's files by part, and its number of parts; a store without parts is one."""
    found, parts = defaultdict(set), 1
    for file in store.inputFiles():
        of, part = re.search(r"/parts=(\d+)/", file), re.search(r"/part=(\d+)/", file)
        parts = int(of[1]) if of else parts
        found[int(part[1]) if of and part else 0].add(file)
    return found, parts


def summarise_store(store: DataFrame, path: str, depth: int = DEPTH) -> list[int]:
    """Bring the summary at ``path`` up to date with ``store`` and return the parts that were read.

    ``store`` is read from files.  If it is kept in ``FOLDERS`` parts by the hash of ``_id`` and has the
    column ``part``, only parts with other files than last time are read.  Parts may change but not vanish.
    The hashes are written as they are read; copies of a document are left out where they are used.
    """
    spark, leaves = store.sparkSession, FANOUT ** depth
    files, parts = _files(store)
    if parts != FOLDERS:
        files = {0: set().union(*files.values())}
    known = defaultdict(set)
    for row in read_if_written(spark, path + "/files", SOURCES).collect():
        known[row.part].add(row.file)
    changed = sorted(p for p in files.keys() | known.keys() if files.get(p) != known.get(p))
    if not changed:
        return []
    folders = changed if parts == FOLDERS else list(range(FOLDERS))
    docs = store.where(F.col("part").isin(changed)) if parts == FOLDERS else store
    # In order of leaves, so that a comparison can skip most of a file.
    (_hashed(docs, leaves).select(DOCUMENTS.fieldNames()).sortWithinPartitions("part", "leaf").write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic" if parts == FOLDERS else "static").partitionBy("part").parquet(path + "/documents"))
    read = read_if_written(spark, path + "/documents", DOCUMENTS).where(F.col("part").isin(folders))
    once = read.select(F.col("leaf").alias("node"), *[F.xxhash64(F.lit(i), "_id", *HASHES).alias(f"d{i}") for i in (1, 2)]).distinct()
    fresh = once.groupBy("node").agg(F.array(F.bit_xor("d1"), F.bit_xor("d2"), F.count("*")).alias("digest"))
    old = read_if_written(spark, path + "/nodes", NODES).where((F.col("level") == depth) & ~F.pmod(F.col("node"), F.lit(FOLDERS)).isin(folders))
    tree = materialize(_tree(materialize(old.select("node", "digest").union(fresh)), depth))
    tree.coalesce(1).write.mode("overwrite").parquet(path + "/nodes")
    # Written last: a run that was cut short before is done again.
    sources = spark.createDataFrame([(p, f) for p, names in files.items() for f in sorted(names)], SOURCES)
    sources.coalesce(1).write.mode("overwrite").parquet(path + "/files")
    return changed


def differing_leaves(spark: SparkSession, first: str, second: str, depth: int = DEPTH) -> list[int]:
    """The leaves in which two summaries differ, found from the root down."""
    trees = [read_if_written(spark, path + "/nodes", NODES) for path in (first, second)]
    within = [0]
    for level in range(depth + 1):
        a, b = (t.where((F.col("level") == level) & F.col("node").isin(within)).select("node", "digest") for t in trees)
        both = a.join(b.withColumnRenamed("digest", "other"), "node", "full")
        differ = sorted(r.node for r in both.where(~F.col("digest").eqNullSafe(F.col("other"))).collect())
        if not differ or level == depth:
            return differ
        within = [n * FANOUT + i for n in differ for i in range(FANOUT)]
    return []


def compare_summaries(spark: SparkSession, first: str, second: str, depth: int = DEPTH) -> DataFrame:
    """Documents that two summarised stores don't hold alike: ``_id``, ``difference`` (``only_first``,
    ``only_second`` or ``changed``) and the paths of the changed ``fields``."""
    leaves = differing_leaves(spark, first, second, depth)
    wanted = F.col("part").isin(sorted({n % FOLDERS for n in leaves})) & F.col("leaf").isin(leaves)
    a, b = (read_if_written(spark, path + "/documents", DOCUMENTS).where(wanted).select("_id", *HASHES) for path in (first, second))
    # One hash per document tells which ones differ; only those are joined with all their fields.
    x, y = (docs.groupBy("_id").agg(F.first(F.xxhash64(*HASHES)).alias(name)) for docs, name in ((a, "x"), (b, "y")))
    differ = materialize(x.join(y, "_id", "full").where(~F.col("x").eqNullSafe(F.col("y"))))
    changed = F.col("x").isNotNull() & F.col("y").isNotNull()
    keys = bounded_broadcast(differ.where(changed).select(F.xxhash64("_id").alias("key")), CHANGED_LIMIT)
    a, b = (docs.join(keys, F.xxhash64("_id") == F.col("key"), "left_semi").dropDuplicates(["_id"]) for docs in (a, b))
    both = a.join(b.withColumnsRenamed({name: f"other_{name}" for name in HASHES}), "_id")
    fields = F.array_compact(F.array(*[F.when(F.col(name) != F.col(f"other_{name}"), F.lit(path)) for name, path in zip(HASHES, PATHS, strict=True)]))
    one_sided = differ.where(~changed).select("_id", F.when(F.col("y").isNull(), "only_first").otherwise("only_second").alias("difference"),
                                              F.array().cast("array<string>").alias("fields"))
    return both.select("_id", F.lit("changed").alias("difference"), fields.alias("fields")).where(F.size("fields") > 0).union(one_sided)


# Reference SQL (DuckDB): the ballots against the same ballots merged with the feed.
_NAMES = {path: name for name, path in FLAT_FIELDS.items()}
COMPARE_BALLOT_STORES_SQL = "WITH " + STORED_SQL + ", merged AS (" + UPSERT_FEED_CORRECTIONS_SQL + """),
j AS (SELECT coalesce(a._id, b._id) AS _id, CASE WHEN b._id IS NULL THEN 'only_first' WHEN a._id IS NULL THEN 'only_second'
        ELSE 'changed' END AS difference, list_filter([""" + ", ".join(
    f"CASE WHEN a._id IS NOT NULL AND b._id IS NOT NULL AND a.{_NAMES[p]} IS DISTINCT FROM b.{_NAMES[p]} THEN '{p}' END" for p in PATHS) + """],
        lambda x: x IS NOT NULL) AS fields
  FROM stored a FULL JOIN merged b ON a._id = b._id)
SELECT _id, difference, fields FROM j WHERE difference <> 'changed' OR len(fields) > 0"""
