"""Finding benchmark passages in documents by a prefix-filtered join.

Every benchmark item is cut into windows of ten words.  A document can only hold a window
if it holds the window's rarest word, so that word alone is joined with the words of all
documents.  Where it occurs, the window must fit between the document's ends at that
position, and then all its words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut, row_key

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
BROADCAST_WINDOWS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str = "text") -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in their own case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _same_case(words: Column) -> Column:
    """Words joined by blanks, with A-Z alone lower-cased."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, words, length, passage``: every window of every item."""
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("all")).where("size(all) > 0")
    starts = items.withColumn("start", F.explode(F.expr(f"sequence(1, greatest(size(all) - {width - 1}, 1))")))
    windows = starts.select("item_id", F.slice("all", F.col("start"), F.lit(width)).alias("words"))
    return windows.select("item_id", "words", F.size("words").alias("length"),
                          _same_case(F.col("words")).alias("passage")).distinct()


def _anchored(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word over all documents and where that stands in it.
    Windows with a word that no document has are gone."""
    placed = windows.select("item_id", "length", "passage", F.posexplode("words").alias("offset", "word"))
    placed = placed.withColumn("word", F.lower("word"))
    wanted = placed.select("word").distinct()
    counts = (docs.select(F.explode(_words()).alias("word")).select(F.lower("word").alias("word"))
              .join(F.broadcast(wanted), "word").groupBy("word").agg(F.count("*").alias("uses")))
    return (placed.join(counts, "word", "left").groupBy("item_id", "length", "passage")
            .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "offset")).alias("rarest"))
            .where("rarest.uses > 0")
            .select("item_id", "length", "passage", F.col("rarest.word").alias("anchor"), F.col("rarest.offset")))


def _hits(docs: DataFrame, anchored: DataFrame) -> DataFrame:
    """``hashed, doc_id, item_id, start, length`` of every window found."""
    words = docs.select("doc_id", row_key().alias("hashed"), _words().alias("words"))
    found = words.select("*", F.posexplode("words").alias("at", "word"))
    first = F.col("at") - F.col("offset")
    return (found.join(F.broadcast(anchored), F.lower("word") == F.col("anchor"))
            .where((first >= 0) & (first + F.col("length") <= F.size("words")))
            .where(_same_case(F.slice("words", first + 1, F.col("length"))) == F.col("passage"))
            .select("doc_id", "hashed", "item_id", first.alias("start"), "length"))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """Which words of each document lie in a passage of the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns
    are ignored.  Returns per row ``doc_id``, ``n_words``, ``n_hit`` (words inside a found
    window), ``n_items``, ``items_sha256`` (of the found item ids as sorted strings, joined by
    commas), ``contaminated`` and ``hashed``, its row key.  An item shorter than ``width`` words
    is one window; an item or document without words, or null, matches nothing.  An item
    without an id marks words but isn't listed.  Equal rows get equal results.

    The benchmark is broadcast in parts of at most ``BROADCAST_WINDOWS`` windows.
    """
    windows = cut(_windows(benchmark, width))
    parts = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    hits = None
    for part in range(parts):
        own = windows.where(F.pmod(F.xxhash64("passage"), F.lit(parts)) == part)
        found = _hits(docs, cut(_anchored(docs, own)))
        hits = found if hits is None else hits.union(found)
    in_order = Window.partitionBy("hashed", "doc_id").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(reached, F.lit(0))))
    per_doc = (hits.withColumn("fresh", fresh).groupBy("hashed", F.col("doc_id").alias("found_id"))
               .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    sizes = docs.select("doc_id", row_key().alias("hashed"), F.size(_words()).cast("long").alias("n_words"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return (sizes.join(per_doc.withColumnRenamed("hashed", "found"),
                       (F.col("hashed") == F.col("found")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated"), "hashed"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark."""
    found = contamination(docs, benchmark, width).where("contaminated").select("hashed").distinct()
    key = F.xxhash64(docs["doc_id"], docs["text"])
    return docs.join(found, key == found["hashed"], "left_anti")
