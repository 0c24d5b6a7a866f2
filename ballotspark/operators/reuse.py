"""Reusing a small intermediate result across several branches of a job.

When one aggregate of the ballots feeds several branches (a national winner and
per-state awards, say), Spark would recompute it, and scan the ballots, once
per branch.  ``materialize`` writes it once to the cluster's shared checkpoint
folder and reads it back: later branches read the small table, lineage is cut,
and a lost executor does not force a rescan.  Use it only for aggregates whose
size is bounded by the number of states, parties or time chunks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ballotspark.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint folder.

    The input is persisted for the duration of the write, so it is computed
    once rather than once for the action and again for the checkpoint files.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
