"""Cutting lineage and reading tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so later steps
    neither recompute it nor lose it with an executor."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_column(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, whatever else the table carries."""
    return docs.select("doc_id", "text")


def row_key() -> Column:
    """A number that tells rows apart by doc_id and text, defined for nulls too."""
    return F.xxhash64("doc_id", "text")
