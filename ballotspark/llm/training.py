"""Labelled examples for models that are fitted on a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def held_out() -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def bounded_sample(rows: DataFrame, most: int = SAMPLE_ROWS) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, picked by doc_id."""
    share = most / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 20)) < int(share * (1 << 20)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, text, label`` of about ``most`` labelled documents outside the held-out
    fifth.  Of several labels for one document the largest counts; null ones don't.  Of
    several texts with one doc_id the first in order counts."""
    picked = bounded_sample(labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
                            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")), most)
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")))
