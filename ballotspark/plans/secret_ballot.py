"""Restoring the secret ballot: who voted in one table, what was voted in another."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.schema import PARTY, STATE, VALIDITY, VOTING_DATE
from ballotspark.sources.sinks import overwrite_table

CHUNKS = 4096


def voter_register(ballots: DataFrame) -> DataFrame:
    """One row per document: all about the voter and the voting date, in order of voter numbers."""
    docs = ballots.select("_id", "voter", F.col(VOTING_DATE).alias("voting_date")).dropDuplicates(["_id"])
    return docs.select("voter.*", "voting_date").orderBy("voter_id", "last_name", "first_name")


def _draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add 128 bits from the operating system's random source to every row."""
    for rows in batches:
        bits = os.urandom(16 * len(rows))
        yield rows.assign(draw=[bits[i:i + 16] for i in range(0, len(bits), 16)])


def ballot_box(ballots: DataFrame, path: str) -> DataFrame:
    """Write one row per document to ``path``: its state, validity and party, numbered in random order.

    The draws are written first, so that a task that runs again can't draw anew after others have
    used its numbers.  They are emptied at the end, since their order could still lead to the voters.
    """
    votes = (ballots.select("_id", F.col(STATE).alias("state"), F.col(VALIDITY).alias("vote_valid"), F.col(PARTY).alias("party"))
             .dropDuplicates(["_id"]).drop("_id"))
    fields = votes.select("*").schema.add("draw", "binary")
    drawn = overwrite_table(votes.mapInPandas(_draw, fields), path + "-draws")
    # Chunks by the draws' first bits are numbered one after the other.
    chunk = F.conv(F.substring(F.hex("draw"), 1, 3), 16, 10).cast("int")
    rows = drawn.withColumn("chunk", chunk)
    before = F.sum("n").over(Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("chunk").agg(F.count("*").alias("n")).select("chunk", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.col("start") + F.row_number().over(Window.partitionBy("chunk").orderBy("draw"))
    box = overwrite_table(rows.join(bounded_broadcast(starts), "chunk")
                          .select(number.cast("long").alias("ballot_number"), "state", "vote_valid", "party"), path)
    overwrite_table(drawn.sparkSession.createDataFrame([], fields), path + "-draws")
    return box
