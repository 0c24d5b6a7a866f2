"""From counted ballots to a certified result: certification, call times, the audit
draw and the anonymous release of votes.

Rules that look at whole states work on counts per state, never on the ballots of a
state, so a state may hold any share of all ballots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.functions.dates import age_band, voter_age, voting_timestamp
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.operators.reuse import materialize
from ballotspark.plans.electoral import awards_from_tally, join_electors
from ballotspark.plans.quality import EDGE_SPACE, state_keys
from ballotspark.schema import GENDER, PARTY, STATE


# ------------------------------------------------------------ certification
def classify_documents(docs: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Flat documents with canonical ``state``, tidied ``party`` and the ``reason`` to reject
    them, if any: ``not_valid``, ``bad_state`` or ``missing_party``, the first that applies."""
    party = F.concat(F.upper(F.substring("_party", 1, 1)), F.lower(F.expr("substring(_party, 2)")))
    keyed = (docs.withColumn("key", F.lower(F.regexp_replace("state", EDGE_SPACE, "")))
             .withColumn("_party", F.regexp_replace("party", EDGE_SPACE, "")))
    found = keyed.join(bounded_broadcast(state_keys(state_codes)), "key", "left")
    reason = (F.when(~F.coalesce(is_valid("vote_valid"), F.lit(False)), "not_valid")
              .when(F.col("canonical").isNull(), "bad_state")
              .when(F.coalesce(F.col("_party"), F.lit("")) == "", "missing_party"))
    return found.select("_id", "voter_id", F.col("canonical").alias("state"), party.alias("party"),
                        reason.alias("reason"))


def reject_repeat_voters(classified: DataFrame) -> DataFrame:
    """Mark ``repeat_voter`` on every acceptable document but the one with the smallest
    ``_id`` of its voter number.  Joined back on ``_id``, so no voter number is a hot key."""
    known = classified.where(F.col("reason").isNull() & F.col("voter_id").isNotNull())
    first = known.groupBy("voter_id").agg(F.min("_id").alias("_first")).select("_first")
    marked = classified.join(first, F.col("_id") == F.col("_first"), "left")
    repeat = F.col("voter_id").isNotNull() & F.col("_first").isNull()
    return marked.withColumn("reason", F.coalesce("reason", F.when(repeat, "repeat_voter"))).drop("_first")


def certify(counted: DataFrame, electors: DataFrame) -> DataFrame:
    """Per elector state with counted documents: leading party (a tie goes to the national
    leader), its votes, all votes and the electors."""
    tally = materialize(join_electors(
        counted.groupBy("state", "party").agg(F.count(F.lit(1)).alias("votes")), electors))
    totals = tally.groupBy(F.col("state").alias("_s")).agg(F.sum("votes").alias("total_votes"))
    return (awards_from_tally(tally).join(totals, F.col("state") == F.col("_s"))
            .select("state", F.col("awarded_party").alias("party"), F.col("max_votes").alias("votes"),
                    "total_votes", "tied", "electors"))


# --------------------------------------------------------------- call times
def _first_decision(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per state, the first ``t`` after which the leader can't be caught.

    ``counts`` has ``k`` ballots per (state, t, party), ``totals`` all ballots of each
    state.  Once decided, a state stays decided: any ballot moves lead and rest by one
    at most, so the first such ``t`` is the decision.
    """
    parties = counts.select("state", "party").distinct()
    times = counts.select("state", "t").distinct()
    grid = times.join(parties, "state")         # a state's times by its few parties
    k = counts.select(F.col("state").alias("_s"), F.col("t").alias("_t"), F.col("party").alias("_p"), "k")
    dense = grid.join(k, (F.col("state") == F.col("_s")) & (F.col("t") == F.col("_t"))
                      & F.col("party").eqNullSafe(F.col("_p")), "left")
    so_far = F.sum(F.coalesce("k", F.lit(0))).over(
        Window.partitionBy("state", "party").orderBy("t"))
    standing = dense.withColumn("votes", so_far).groupBy("state", "t").agg(
        F.sum("votes").alias("counted"),
        F.sort_array(F.collect_list(F.struct("votes", "party")), asc=False).alias("top"))
    second = F.coalesce(F.get("top", F.lit(1))["votes"], F.lit(0))
    decided = (standing.join(totals, "state")
               .where(F.col("top")[0]["votes"] - second > F.col("ballots") - F.col("counted")))
    return decided.groupBy("state").agg(F.min(F.struct(
        "t", "counted", F.col("top")[0]["party"].alias("party"))).alias("d")).select("state", "d.*")


def race_call_times(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """When each elector state was decided, for whom, and the electors decided for that party
    by then.  A state that ends in a tie has no decision.

    The deciding minute is found from counts per minute; only the ballots of that minute
    are then looked at one by one.
    """
    events = join_electors(
        ballots.where(is_valid()).select(F.col(STATE).alias("state"), F.col(PARTY).alias("party"),
                                         voting_timestamp("voting_time").alias("ts"))
        .where(F.col("ts").isNotNull()), electors).withColumn("minute", F.date_trunc("minute", "ts").cast("timestamp_ntz"))
    minutes = materialize(events.groupBy("state", F.col("minute").alias("t"), "party")
                          .agg(F.count(F.lit(1)).alias("k")))
    totals = materialize(minutes.groupBy("state").agg(F.sum("k").alias("ballots")))
    called = materialize(_first_decision(minutes, totals).select("state", F.col("t").alias("called")))
    # What was counted before the minute enters as one row per party, just ahead of it.
    before = (minutes.join(called, "state").where(F.col("t") < F.col("called"))
              .groupBy("state", "called", "party").agg(F.sum("k").alias("k"))
              .select("state", F.expr("called - INTERVAL 1 SECOND").alias("t"), "party", "k"))
    within = (events.join(bounded_broadcast(called), "state").where(F.col("minute") == F.col("called"))
              .groupBy("state", F.col("ts").alias("t"), "party").agg(F.count(F.lit(1)).alias("k")))
    decided = _first_decision(materialize(before.unionByName(within)), totals)
    rows = (join_electors(totals, electors).join(
        decided.select(F.col("state").alias("_s"), F.col("t").alias("decided_at"), "party", "counted"),
        F.col("state") == F.col("_s"), "left"))
    by_then = Window.partitionBy("party", F.col("decided_at").isNull()).orderBy("decided_at")
    return rows.select("state", "party", "decided_at", "counted", "ballots", "electors",
                       F.when(F.col("decided_at").isNotNull(), F.sum("electors").over(by_then)).alias("party_electors"))


# -------------------------------------------------------------------- audit
def _documents(ballots: DataFrame, **more) -> DataFrame:
    """Valid ballots of a known state, one per ``_id``."""
    fields = {"state": F.col(STATE), "party": F.col(PARTY), **more}
    return (ballots.where(is_valid() & F.col(STATE).isNotNull())
            .groupBy("_id").agg(F.min(F.struct(*[c.alias(n) for n, c in fields.items()])).alias("d"))
            .select("_id", "d.*"))


def audit_ballot_draw(ballots: DataFrame, seed: int = 2023) -> DataFrame:
    """Ballots to check by hand: 4.8 times the state's ballots over its lead, rounded up (the
    usual size for a 10% risk limit), and every ballot where that exceeds them or nobody leads.

    Ballots are drawn in the order of a seeded SHA-256 of their id.  Counts per leading
    digits of the hash place each ballot, so no task sorts a whole state.
    """
    drawn = _documents(ballots).withColumn("h", F.sha2(F.concat(F.lit(f"{seed}:"), "_id"), 256)) \
        .withColumn("slot", F.substring("h", 1, 4))
    counts = materialize(drawn.groupBy("state", "slot", "party").agg(F.count(F.lit(1)).alias("k")))
    votes = counts.groupBy("state", "party").agg(F.sum("k").alias("v"))
    top = F.sort_array(F.collect_list("v"), asc=False)
    sizes = votes.groupBy("state").agg(F.sum("v").alias("state_ballots"), top.alias("top")).withColumn(
        "lead", F.col("top")[0] - F.coalesce(F.get("top", F.lit(1)), F.lit(0)))
    wanted = F.expr("(48 * state_ballots + 10 * lead - 1) div (10 * lead)")
    sizes = sizes.select("state", "state_ballots", F.when(F.col("lead") == 0, F.col("state_ballots"))
                         .otherwise(F.least(wanted, F.col("state_ballots"))).alias("sample_size"))
    slots = counts.groupBy("state", "slot").agg(F.sum("k").alias("k"))
    before = F.sum("k").over(Window.partitionBy("state").orderBy("slot")) - F.col("k")
    slots = (slots.withColumn("before", before).join(sizes, "state")
             .where(F.col("before") < F.col("sample_size")).drop("k"))
    place = F.row_number().over(Window.partitionBy("state", "slot").orderBy("h", "_id"))
    return (drawn.select("state", "slot", "h", "_id").join(bounded_broadcast(materialize(slots)), ["state", "slot"])
            .withColumn("draw_number", F.col("before") + place)
            .where(F.col("draw_number") <= F.col("sample_size"))
            .select("state", "draw_number", "_id", "sample_size", "state_ballots"))


# ------------------------------------------------------------------ release
def anonymous_vote_release(ballots: DataFrame, min_ballots: int = 10) -> DataFrame:
    """Votes by state, gender, age band and party in groups that hide every single vote.

    A group is safe with ``min_ballots`` ballots and two parties.  The other groups of a
    state form one pool; if that isn't safe either, the state's smallest safe group joins
    it, which makes it safe, and without one the pool is withheld.
    """
    counts = materialize(_documents(ballots, gender=F.col(GENDER), age_band=age_band(voter_age()))
                         .groupBy("state", "gender", "age_band", "party").agg(F.count(F.lit(1)).alias("votes")))
    group, state = Window.partitionBy("state", "gender", "age_band"), Window.partitionBy("state")

    def is_safe(ballots_, parties):
        return (ballots_ >= min_ballots) & (parties >= 2)

    sized = counts.withColumn("n", F.sum("votes").over(group)).withColumn(
        "safe", is_safe(F.col("n"), F.count(F.lit(1)).over(group)))
    loose = F.when(~F.col("safe"), F.struct("party"))
    pooled = sized.withColumn("pool", F.sum(F.when(~F.col("safe"), F.col("votes"))).over(state)).withColumn(
        "short", F.col("pool").isNotNull() & ~is_safe(F.col("pool"), F.size(F.collect_set(loose).over(state))))
    order = [F.col("safe").desc(), F.col("n"), F.col("gender").asc_nulls_last(), F.col("age_band")]
    joins = F.col("safe") & F.col("short") & (F.dense_rank().over(state.orderBy(*order)) == 1)
    placed = (pooled.withColumn("joins", joins)
              .withColumn("rescued", F.max("joins").over(state))
              .where(F.col("safe") | ~F.col("short") | F.col("rescued")))
    other = ~F.col("safe") | F.col("joins")
    return (placed.groupBy("state", F.when(other, "other").otherwise(F.col("gender")).alias("gender"),
                           F.when(other, "other").otherwise(F.col("age_band")).alias("age_band"), "party")
            .agg(F.sum("votes").alias("votes")))
