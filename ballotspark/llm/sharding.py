"""Sharding documents along a Hilbert curve over their metadata.

Source, language and length are cut into bins that hold about as many rows each.  Rows
are ordered by where their bins lie on a Hilbert curve and cut into runs of equal length.
Neighbours on the curve are alike in every dimension, so each shard covers a small box of
the metadata and a reader that filters on any of them skips most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.llm.positions import hash_chunk, running_totals
from ballotspark.llm.storage import cut, row_key
from ballotspark.operators.lookup import bounded_broadcast

BITS = 4


def hilbert_index(bins: list[str], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell given by one bin number per dimension.

    From the coarsest bit down, each dimension reflects or swaps the finer bits of the
    first one; the Gray code of the result, read bit by bit across dimensions, is the
    position.
    """
    steps = F.array(*(F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(len(bins))))

    def turn(x: Column, step: Column) -> Column:
        own, first, finer = F.get(x, step.i), F.get(x, F.lit(0)), step.q - 1
        reflect = own.bitwiseAND(step.q) != 0
        change = F.when(reflect, finer).otherwise(first.bitwiseXOR(own).bitwiseAND(finer))
        return F.transform(x, lambda v, k: F.when((k == 0) | ((k == step.i) & ~reflect), v.bitwiseXOR(change))
                           .otherwise(v))

    def read(x: Column) -> Column:
        axes = [F.get(x, F.lit(0))]
        for i in range(1, len(bins)):
            axes.append(F.get(x, F.lit(i)).bitwiseXOR(axes[-1]))
        flips = reduce(Column.bitwiseXOR, (F.when(axes[-1].bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0)
                                           for b in range(1, bits)))
        bit = [F.shiftright(a.bitwiseXOR(flips), b).bitwiseAND(F.lit(1)).cast("long")
               for b in range(bits - 1, -1, -1) for a in axes]
        return sum((F.shiftleft(v, len(bit) - 1 - k) for k, v in enumerate(bit)), F.lit(0).cast("long"))

    turned = F.aggregate(steps, F.array(*(F.col(b).cast("int") for b in bins)), turn)
    return F.get(F.transform(F.array(turned), read), F.lit(0))


def shard_by_curve(rows: DataFrame, dimensions: list[str], shards: int = 40, bits: int = BITS) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within a shard).

    ``rows`` needs a ``hashed`` long column that orders rows of one cell.  Row counts of
    shards differ by one at most.  Null is a value of its own in every dimension.
    Rows equal in every respect may swap slots.  An empty table gives an empty result.
    """
    counts = cut(rows.groupBy(*dimensions).agg(F.count("*").alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    cells = counts.withColumns({
        f"bin_{i}": F.floor((F.sum("rows").over(Window.orderBy(d)) - 1) * (1 << bits) / F.lit(total or 1))
        for i, d in enumerate(dimensions)})
    bins = [f"bin_{i}" for i in range(len(dimensions))]
    along = Window.orderBy("curve", *dimensions)
    cells = cut(cells.withColumn("curve", hilbert_index(bins, bits)).select(
        *(F.col(d).alias(f"cell_{d}") for d in dimensions), "curve", F.row_number().over(along).alias("cell"),
        (F.sum("rows").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows"))
        .alias("cell_start")))
    same = reduce(Column.__and__, (rows[d].eqNullSafe(cells[f"cell_{d}"]) for d in dimensions))
    placed = (rows.join(bounded_broadcast(cells), same).drop(*(f"cell_{d}" for d in dimensions))
              .withColumn("one", F.lit(1).cast("long")))
    placed = running_totals(placed, "cell", hash_chunk("hashed"), ["hashed"], {"nth": "one"})
    return (placed.withColumn("shard", F.expr(f"((cell_start + nth) * {shards} div {max(total, 1)})").cast("int"))
            .withColumn("slot", F.expr(f"cell_start + nth - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("cell", "cell_start", "nth", "one"))


def _length_level() -> Column:
    """Four levels to each doubling of the text's bytes."""
    return F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1) * 4).cast("int")


def shard_digest(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of every document with its size in bytes and its text's checksum.

    A null text has size 16 like an empty one and the checksum of an empty text.
    """
    rows = docs.select(
        "doc_id", "source", "lang", _length_level().alias("length_level"), row_key().alias("hashed"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = shard_by_curve(rows, ["source", "lang", "length_level"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The columns of documents plus ``curve``, ``shard`` and ``slot``.  Written with
    ``partitionBy("shard")``, each shard is a folder that metadata filters can skip."""
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars", row_key().alias("hashed"),
                       _length_level().alias("length_level"))
    return shard_by_curve(rows, ["source", "lang", "length_level"], shards).drop("hashed", "length_level")
