"""The corpus jobs over a folder of tables: each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm import (
    credentials, decontamination, language, lexical_search, mixing, near_duplicates, passages, quality, sharding,
    toxicity, web_pages,
)
from ballotspark.llm.storage import table
from ballotspark.llm.training import held_out


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, and where."""
    docs = table(spark, root, "documents")
    scored = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards along a curve over its metadata."""
    return sharding.shard_digest(table(spark, root, "documents"))


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return web_pages.page_texts(table(spark, root, "pages"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand in several documents."""
    return passages.repeated_passages(table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix with weighted sources takes."""
    return mixing.mix_sources(table(spark, root, "documents")).drop("hashed")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark")).drop("hashed")


def found_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    docs = table(spark, root, "documents")
    return credentials.credentials(docs, credentials.fit_formats(docs))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), width=4).drop("hashed", "linked")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    docs = table(spark, root, "documents")
    return language.languages(docs, *language.fit_languages(docs)).withColumn("held_out", held_out())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of every document and whether it stays in the corpus."""
    docs = table(spark, root, "documents")
    return quality.quality_verdicts(docs, quality.fit_cutoffs(docs, table(spark, root, "labels")))


def best_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit every benchmark item best."""
    return lexical_search.best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
