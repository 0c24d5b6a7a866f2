"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal blocks of words.  Slot ``i`` of it takes the ``i``-th point of
the golden-ratio sequence, and the source whose share of the cumulative targets covers
that point.  Any stretch of the mix therefore holds every source in its right share.
The ``k``-th slot of a source takes the ``k``-th block of that source's shuffled documents,
starting over when they are used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.llm.positions import hash_chunk, running_totals
from ballotspark.llm.storage import cut, row_key
from ballotspark.operators.lookup import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
GOLDEN_STEP = 1327217885    # odd, nearest to 2**31 / golden ratio
TURN = 1 << 31
GRID = 1024                 # cells of the turn by which points find their source


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """``source, part, source_size, target``: how many words each source gives.

    ``sizes`` has ``source`` and ``size``.  Sources by code point, null last, take ``weights`` in
    turn and divide ``share`` times all words by them.  No source gives more than
    ``most_repeats`` times its words; what it can't give goes to the others by weight.

    Sources are taken in the order in which they would hit that limit.  One is limited
    exactly if, with those before it limited, its part of the rest exceeds its own limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
               .withColumn("part", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("part") % len(weights)))
               .withColumn("limit", F.col("source_size") * most_repeats))
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "part")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(onwards))
    sources = sources.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                  F.struct(F.col("limit") / F.col("weight"), "part", "level"))
    level = F.min(free).over(everything).getField("level")
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return sources.select("source", F.col("part").cast("int"), "source_size", target.alias("target"))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``part, block, place``: when the mix takes each block of each source.

    The sequence serves every source evenly, but may end a few blocks short of a target;
    those blocks close the mix.
    """
    spark = sources.sparkSession
    ends = F.sum("target").over(Window.orderBy("part"))
    shares = sources.where("target >= 1").withColumn("end", ends)
    shares = shares.withColumn("all", F.max("end").over(Window.partitionBy()))
    shares = shares.select(
        "part", F.ceil(F.floor("target") / block_words).alias("blocks"),
        F.round((F.col("end") - F.col("target")) / F.col("all") * TURN).cast("long").alias("low"),
        F.round(F.col("end") / F.col("all") * TURN).cast("long").alias("high"))
    slots = sources.agg(F.ceil(F.sum("target") / block_words)).first()[0] or 0
    cells = shares.where("high > low").withColumn(
        "cell", F.explode(F.expr(f"sequence(low div {TURN // GRID}, (high - 1) div {TURN // GRID})")))
    points = spark.range(slots).select(
        F.col("id").alias("place"), F.expr(f"((id % {TURN}) * {GOLDEN_STEP}) % {TURN}").alias("point"))
    points = points.withColumn("cell", F.expr(f"point div {TURN // GRID}"))
    drawn = (points.join(bounded_broadcast(cells), "cell").where("low <= point and point < high")
             .select("part", "place", F.lit(1).cast("long").alias("one")))
    ranked = running_totals(drawn, "part", F.expr("place div 65536"), ["place"], {"block": "one"})
    ranked = cut(ranked.join(bounded_broadcast(shares.select("part", "blocks")), "part").where("block < blocks")
                 .select("part", "block", "place"))
    served = ranked.groupBy("part").agg(F.count("*").alias("served"))
    closing = (shares.join(served, "part", "left").withColumn("served", F.coalesce("served", F.lit(0)))
               .where("served < blocks")
               .select("part", F.explode(F.expr("sequence(served, blocks - 1)")).alias("block"))
               .withColumn("place", F.lit(slots) + F.col("block")))
    return ranked.union(closing)


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, **targets) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns per
    row ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (of its source, see
    ``source_targets``), ``taken`` (its words in the mix, repeats counted), ``first_place`` (the
    slot where it first appears, null if it doesn't) and ``hashed``, its row key.
    Null and empty texts have no words and are never taken.  Results depend on the rows
    alone, not on their order.
    """
    sizes = cut(docs.select("doc_id", "source", row_key().alias("hashed"),
                            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = cut(source_targets(sizes, **targets))
    blocks = schedule(sources, block_words)
    shuffled = sizes.join(bounded_broadcast(sources.withColumnRenamed("source", "name")),
                          F.col("source").eqNullSafe(F.col("name"))).withColumn("one", F.lit(1).cast("long"))
    shuffled = running_totals(shuffled, "part", hash_chunk("hashed"), ["hashed", "size"], {"begin": "size", "nth": "one"})
    # A document lies at `begin` in each pass over its source; cut each pass at the target.
    passes = (shuffled.withColumn("last_pass", F.greatest(F.lit(0), F.ceil(
                  (F.floor("target") - F.col("begin")) / F.greatest("source_size", F.lit(1))) - 1))
              .withColumn("turn", F.explode(F.expr("sequence(0L, last_pass)")))
              .withColumn("low", F.col("begin") + F.col("turn") * F.col("source_size"))
              .withColumn("high", F.least(F.col("low") + F.col("size"), F.floor("target"))))
    pieces = passes.withColumn("block", F.explode_outer(F.expr(
        f"if(high > low, sequence(low div {block_words}, (high - 1) div {block_words}), null)")))
    used = F.when(F.col("place").isNotNull(), F.least("high", (F.col("block") + 1) * block_words)
                  - F.greatest("low", F.col("block") * block_words)).otherwise(0)
    return (pieces.join(blocks, ["part", "block"], "left")
            .groupBy("part", "nth", "doc_id", "hashed", "size", "source_size", "target")
            .agg(F.sum(used).cast("long").alias("taken"), F.min("place").alias("first_place"))
            .drop("part", "nth"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``.

    A document appears once for each pass that takes at least half of its words; equal rows
    share their passes evenly.
    """
    times = (mix_sources(docs, **options).where("taken > 0").groupBy("hashed")
             .agg(F.sum(F.floor(F.col("taken") / F.col("size") + 0.5)).alias("times"), F.count("*").alias("rows"))
             .where("times > 0").select("hashed", F.ceil(F.col("times") / F.col("rows")).cast("int").alias("times")))
    return (docs.select(F.struct("*").alias("doc"), row_key().alias("hashed")).join(times, "hashed")
            .select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*"))
