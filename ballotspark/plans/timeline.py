"""Turnout through time: hourly counts, polling-place peaks, lead changes and
the effect of late-recorded ballots.

Lead changes need the running count of every party after each ballot, which
is inherently ordered.  Instead of one window over a whole state (one task for
the largest state), ballots are cut into (state, time-bucket) chunks: a small
per-chunk tally gives, by a running sum over chunks, each chunk's starting
counts; each chunk is then replayed on its own in a grouped pandas function.
The work per task is bounded by the chunk, not by the size of a state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid, top_order
from ballotspark.functions.dates import strict_date, voting_timestamp
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.operators.reuse import materialize
from ballotspark.plans.results import VOTING_TIME_SQL_EXPR as _VT
from ballotspark.schema import LOCATION, PARTY, STATE, VOTING_DATE


def hourly_ballot_counts(ballots: DataFrame) -> DataFrame:
    """Ballots cast per state and clock hour, all and valid (NULL hour a group)."""
    hour = F.date_trunc("hour", voting_timestamp(F.col("voting_time"))).cast("timestamp_ntz")
    return (ballots.groupBy(F.col(STATE).alias("state"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("ballots"), F.count(F.when(is_valid(), 1)).alias("valid")))


def polling_place_peak_hour(ballots: DataFrame) -> DataFrame:
    """Busiest clock hour of every polling place, its ballots then and in total.

    Counts per (place, hour) come from one aggregation; the place total and the
    peak are windows over that small table.
    """
    hour = F.date_trunc("hour", voting_timestamp(F.col("voting_time"))).cast("timestamp_ntz")
    per_hour = (ballots.where(F.col(LOCATION).isNotNull() & F.col(STATE).isNotNull())
                .groupBy(F.col(STATE).alias("state"), F.col(LOCATION).alias("voting_location"),
                         hour.alias("hour"))
                .agg(F.count(F.lit(1)).alias("k")))
    w = Window.partitionBy("state", "voting_location")
    order = [F.col("hour").isNull(), F.col("k").desc(), F.col("hour").asc()]
    ranked = (per_hour.withColumn("ballots", F.sum("k").over(w))
              .withColumn("_r", F.row_number().over(w.orderBy(*order))))
    timed = F.col("hour").isNotNull()
    return ranked.where(F.col("_r") == 1).select(
        "state", "voting_location", "ballots", F.col("hour").alias("peak_hour"),
        F.when(timed, F.col("k")).otherwise(F.lit(0)).alias("peak_ballots"))


def late_ballot_impact(ballots: DataFrame) -> DataFrame:
    """Per state: ballots recorded after their voting day and whether leaving
    them out changes the winner.  One aggregation, then windows over it."""
    cast_at = voting_timestamp(F.col("voting_time"))
    late = F.coalesce(F.to_date(cast_at) > strict_date(F.col(VOTING_DATE)), F.lit(False))
    counts = (ballots.where(is_valid() & F.col(STATE).isNotNull())
              .groupBy(F.col(STATE).alias("state"), F.col(PARTY).alias("party"))
              .agg(F.count(F.lit(1)).alias("all_votes"),
                   F.count(F.when(~late, 1)).alias("on_time_votes")))
    w = Window.partitionBy("state")
    ranked = (counts
              .withColumn("r_all", F.row_number().over(w.orderBy(*top_order("all_votes", "party"))))
              .withColumn("r_on", F.row_number().over(w.orderBy(*top_order("on_time_votes", "party")))))
    agg = ranked.groupBy("state").agg(
        F.sum(F.col("all_votes") - F.col("on_time_votes")).alias("late_ballots"),
        F.max(F.when(F.col("r_all") == 1, F.col("party"))).alias("winner_all"),
        F.max(F.when((F.col("r_on") == 1) & (F.col("on_time_votes") > 0), F.col("party")))
        .alias("winner_on_time"))
    return agg.select("state", "late_ballots", "winner_all", "winner_on_time",
                      (~F.col("winner_all").eqNullSafe(F.col("winner_on_time"))).alias("changed"))


def _leader_index(counts: np.ndarray) -> np.ndarray:
    """Row-wise leader: the highest count, ties to the earliest column (the
    columns are in preference order: ascending party, NULL last)."""
    return np.argmax(counts, axis=1)


def _replay_chunk(key: tuple, pdf: pd.DataFrame, start_pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one chunk of a state's ballots in time order and count leader changes.

    ``pdf`` holds the chunk's ballots (``ts``, ``_id``, ``pos``: the 1-based
    party position in preference order, ``w``: how many identical copies the
    row stands for); ``start_pdf`` one row with the state's party names and
    their counts before the chunk.  Copies are adjacent in the replay order and
    add to one party only, so they can change the leader at most once: a
    weighted row counts one change when the leader after it differs.
    """
    if len(pdf) == 0:
        return pd.DataFrame(columns=["state", "chunk", "n", "changes", "last_leader"])
    pdf = pdf.sort_values(["ts", "_id"], kind="mergesort")
    parties = list(start_pdf["parties"].iloc[0])
    start = np.asarray(start_pdf["start"].iloc[0], dtype=np.int64)
    onehot = np.zeros((len(pdf), len(parties)), dtype=np.int64)
    onehot[np.arange(len(pdf)), pdf["pos"].to_numpy(dtype=np.int64) - 1] = pdf["w"].to_numpy(dtype=np.int64)
    leaders = _leader_index(start + np.cumsum(onehot, axis=0))
    if start.sum() > 0:
        prev = np.concatenate([_leader_index(start[None, :]), leaders[:-1]])
        changes = int((leaders != prev).sum())
    else:
        changes = int((leaders[1:] != leaders[:-1]).sum())
    last = parties[int(leaders[-1])]
    return pd.DataFrame({"state": [key[0]], "chunk": [key[1]], "n": [int(pdf["w"].sum())],
                         "changes": [changes], "last_leader": [last]})


# Slices for each chunk of average size: a slice 64 times as busy as the mean fills one chunk.
SLICES_PER_CHUNK = 64
_CHUNK_SCHEMA = ("state string, chunk long, n long, changes long, last_leader string")


def lead_changes(ballots: DataFrame, rows_per_chunk: int = 200_000) -> DataFrame:
    """Per state: ballots replayed in time order (ties by ``_id``), how many
    ballots changed the leading party, and the final leader.

    Each state's time span is cut into narrow slices of equal width, and slices are
    joined into chunks of about ``rows_per_chunk`` ballots by their running count (one
    chunk for a small state), so busy hours are spread over many pandas groups.  Only
    chunks in which a rival can catch up with the leader are replayed ballot by ballot.
    """
    ts = voting_timestamp(F.col("voting_time"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    events = (ballots.where(is_valid() & F.col(STATE).isNotNull())
              .select(F.col(STATE).alias("state"), F.col(PARTY).alias("party"), "_id",
                      ts.alias("ts"))
              .where(F.col("ts").isNotNull())
              .withColumn("secs", F.timestamp_diff("SECOND", epoch, F.col("ts"))))
    # One pass over the ballots gives counts per (state, second, party); spans
    # and per-chunk counts come from that table, whose size is set by the time
    # span and the number of parties, not by the number of ballots.
    per_second = materialize(
        events.groupBy("state", "secs", "party").agg(F.count(F.lit(1)).alias("k")))
    spans = per_second.groupBy("state").agg(
        F.sum("k").alias("n"), F.min("secs").alias("first_s"), F.max("secs").alias("last_s"))
    width = F.greatest(F.lit(1), F.ceil(
        (F.col("last_s") - F.col("first_s") + 1) * F.lit(rows_per_chunk) / F.col("n") / SLICES_PER_CHUNK))
    spans = materialize(spans.select("state", "first_s", width.cast("long").alias("width")))
    slice_ = F.floor((F.col("secs") - F.col("first_s")) / F.col("width")).cast("long")
    per_slice = materialize(
        per_second.join(bounded_broadcast(spans), "state").withColumn("slice", slice_)
        .groupBy("state", "slice", "party").agg(F.sum("k").alias("k")))
    earlier = F.sum("n").over(Window.partitionBy("state").orderBy("slice")) - F.col("n")
    chunks = materialize(per_slice.groupBy("state", "slice").agg(F.sum("k").alias("n"))
                         .select("state", "slice", F.floor(earlier / rows_per_chunk).alias("chunk")))
    per_chunk = materialize(per_slice.join(bounded_broadcast(chunks), ["state", "slice"])
                            .groupBy("state", "chunk", "party").agg(F.sum("k").alias("k")))
    # Parties of each state with their preference position (ascending, NULL last).
    positions = (per_chunk.select("state", "party").distinct()
                 .withColumn("pos", F.row_number().over(
                     Window.partitionBy("state").orderBy(F.col("party").asc_nulls_last()))))
    names = positions.groupBy("state").agg(
        F.array_sort(F.collect_list(F.struct("pos", "party"))).alias("p")).select(
        "state", F.transform("p", lambda x: x["party"]).alias("parties"))
    # Dense (chunk x party) grid per state; the running sum over it gives every
    # party's count before each chunk.  Its size is set by the time span and
    # the number of parties, not by the number of ballots.
    grid = per_chunk.select("state", "chunk").distinct().join(positions, "state")
    pc = per_chunk.select(F.col("state").alias("s2"), F.col("chunk").alias("c2"),
                          F.col("party").alias("p2"), "k")
    dense = grid.join(pc, (F.col("state") == F.col("s2")) & (F.col("chunk") == F.col("c2"))
                      & F.col("party").eqNullSafe(F.col("p2")), "left")
    w = Window.partitionBy("state", "pos").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    dense = dense.withColumn("before", F.coalesce(F.sum(F.coalesce("k", F.lit(0))).over(w), F.lit(0)))
    starts = (dense.withColumn("k", F.coalesce("k", F.lit(0))).groupBy("state", "chunk")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "before", "k"))).alias("v"),
                   F.max("before").alias("lead"), F.sum("k").alias("n")))
    # The leader keeps at least its votes from before; who can't reach them in this chunk can't lead.
    contenders = F.filter("v", lambda x: x["before"] + x["k"] >= F.col("lead"))
    starts = materialize(starts.join(names, "state").select(
        "state", "chunk", "n", F.transform("v", lambda x: x["before"]).alias("start"), "parties",
        (F.size(contenders) == 1).alias("settled"),
        F.get("parties", F.get(contenders, F.lit(0))["pos"] - 1).alias("leader")))
    settled = starts.where("settled").select(
        "state", "chunk", "n", F.lit(0).cast("long").alias("changes"), F.col("leader").alias("last_leader"))
    starts = starts.where("NOT settled").select("state", "chunk", "parties", "start")
    replayed = chunks.join(starts.select("state", "chunk"), ["state", "chunk"])
    events = (events.join(bounded_broadcast(spans), "state").withColumn("slice", slice_)
              .join(bounded_broadcast(replayed), ["state", "slice"]))
    pos_lookup = bounded_broadcast(positions.select(
        F.col("state").alias("s3"), F.col("party").alias("p3"), "pos"))
    located = events.join(pos_lookup, (F.col("state") == F.col("s3"))
                          & F.col("party").eqNullSafe(F.col("p3")))
    # Copies of one document collapse into one weighted row (combined map-side),
    # so a heavily copied document never fills a pandas group on its own.
    weighted = located.groupBy("state", "chunk", "_id", "ts", "pos").agg(
        F.count(F.lit(1)).alias("w"))
    chunk_events = weighted.groupBy("state", "chunk")
    # Fresh column identities: ``starts`` derives from the same ballots.
    starts = starts.select(*[F.col(c).alias(c) for c in starts.columns])
    per = chunk_events.cogroup(starts.groupBy("state", "chunk")).applyInPandas(
        _replay_chunk, _CHUNK_SCHEMA).unionByName(settled)
    last = Window.partitionBy("state").orderBy(F.col("chunk").desc())
    return (per.withColumn("_r", F.row_number().over(last))
            .groupBy("state").agg(
                F.sum("n").alias("ballots"), F.sum("changes").alias("lead_changes"),
                F.max(F.when(F.col("_r") == 1, F.col("last_leader"))).alias("final_leader")))


# Reference SQL (DuckDB).

HOURLY_BALLOT_COUNTS_SQL = ("SELECT voter.address.state AS state, date_trunc('hour', " + _VT
                            + ") AS hour, count(*)::BIGINT AS ballots, "
                            "count(*) FILTER (WHERE vote.vote_valid = 'Yes')::BIGINT AS valid "
                            "FROM ballots GROUP BY ALL")

POLLING_PLACE_PEAK_HOUR_SQL = """
WITH h AS (SELECT voter.address.state AS state, vote.voting_location AS voting_location,
  date_trunc('hour', """ + _VT + """) AS hour, count(*) AS k FROM ballots
  WHERE vote.voting_location IS NOT NULL AND voter.address.state IS NOT NULL GROUP BY ALL),
t AS (SELECT state, voting_location, sum(k) AS ballots FROM h GROUP BY ALL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, voting_location ORDER BY k DESC, hour ASC) AS rn
      FROM h WHERE hour IS NOT NULL) WHERE rn = 1)
SELECT t.state, t.voting_location, t.ballots::BIGINT AS ballots, p.hour AS peak_hour, coalesce(p.k, 0)::BIGINT AS peak_ballots
FROM t LEFT JOIN p USING (state, voting_location)
"""

LATE_BALLOT_IMPACT_SQL = """
WITH b AS (SELECT voter.address.state AS state, vote.voting_choice.party AS party,
  coalesce((""" + _VT + """)::DATE > CASE WHEN regexp_full_match(vote.voting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(vote.voting_date, '%Y-%m-%d')::DATE END, false) AS late
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL),
c AS (SELECT state, party, count(*) AS a, count(*) FILTER (WHERE NOT late) AS o FROM b GROUP BY ALL),
wa AS (SELECT state, party AS winner_all FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY a DESC, party ASC NULLS LAST) rn FROM c WHERE a > 0) WHERE rn = 1),
wo AS (SELECT state, party AS winner_on_time FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY o DESC, party ASC NULLS LAST) rn FROM c WHERE o > 0) WHERE rn = 1),
l AS (SELECT state, count(*) FILTER (WHERE late) AS late_ballots FROM b GROUP BY ALL)
SELECT l.state, l.late_ballots::BIGINT AS late_ballots, winner_all, winner_on_time,
       winner_all IS DISTINCT FROM winner_on_time AS changed
FROM l LEFT JOIN wa USING (state) LEFT JOIN wo USING (state)
"""
