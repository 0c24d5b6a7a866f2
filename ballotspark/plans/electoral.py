"""Winner-take-all elector totals, tie rules and what-if scenarios.

All of it runs on the (state, party) tally, never on raw ballots: the ballots
are aggregated once, then joined to the small elector table (broadcast after a
size check).  A state takes part only when its name exactly equals an elector
row; others (Puerto Rico, dirty spellings, NULL) drop out of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid, percentage, top_order
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.operators.reuse import materialize
from ballotspark.plans.results import state_party_counts, vote_tally, winners_from_counts
from ballotspark.schema import PARTY, STATE


def join_electors(results: DataFrame, electors: DataFrame) -> DataFrame:
    """Attach elector counts by exact state name; states without an elector
    row (Puerto Rico, dirty spellings, NULL) drop out."""
    return results.join(bounded_broadcast(electors.select("state", "electors")), "state")


def party_vote_totals(results: DataFrame) -> DataFrame:
    """Votes per party over a (state, party, votes) table."""
    return results.groupBy("party").agg(F.sum("votes").alias("total_votes"))


def state_max_votes(results: DataFrame) -> DataFrame:
    """Highest vote count per state."""
    return results.groupBy("state").agg(F.max("votes").alias("max_votes"))


def is_leader(votes="votes", max_votes="max_votes"):
    """1 when a row's votes equal its state's highest count, else 0."""
    return F.when(F.col(votes) == F.col(max_votes), 1).otherwise(0)


def count_tied_leaders(results: DataFrame) -> DataFrame:
    """Add ``max_votes`` and ``winners``: how many rows of the state reach its
    highest count (windows over the whole state)."""
    w = Window.partitionBy("state")
    return (results.withColumn("max_votes", F.max("votes").over(w))
            .withColumn("winners", F.sum(is_leader()).over(w)))


def award_party(winners="winners", party="party", national=None):
    """The national winner when more than one party leads, else the row's party."""
    return F.when(F.col(winners) > 1, national).otherwise(F.col(party))


def sum_electors(awards: DataFrame, party: str = "final_party") -> DataFrame:
    """Electors per awarded party (``final_party``, ``electors``)."""
    return (awards.groupBy(F.col(party).alias("final_party"))
            .agg(F.sum("electors").alias("electors")))


def electoral_totals(winners: DataFrame, electors: DataFrame) -> DataFrame:
    """Electors per party, each matched state going to its recorded winner.

    ``winners`` is the state results table (one row per state).
    """
    return sum_electors(join_electors(winners, electors), "party")


def participating_tally(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Valid (state, party) counts for states with an elector row, plus electors."""
    return join_electors(state_party_counts(ballots), electors)


def national_winner_from_tally(tally: DataFrame) -> DataFrame:
    """One row: the party with most votes over the tally, ties to ascending
    party with NULL last; no row for an empty tally."""
    totals = party_vote_totals(tally).withColumnRenamed("total_votes", "votes")
    return totals.orderBy(*top_order()).limit(1)


def national_winner(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """The party with most valid votes across the states that have electors."""
    return national_winner_from_tally(participating_tally(ballots, electors))


def awards_from_tally(tally: DataFrame) -> DataFrame:
    """Per participating state: top count, number of leaders, tie flag, the
    awarded party (sole leader, or the national winner on a tie) and electors.

    Everything is a window over the tally (one row per state and party), so
    the ballots behind it are aggregated once.
    """
    by_party = Window.partitionBy("party")
    # The national ranking runs over the whole tally, which holds one row per
    # (state, party) pair: small whatever the number of ballots.
    nation = Window.orderBy(F.col("party_votes").desc(), F.col("party").asc_nulls_last()) \
                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = count_tied_leaders(
        tally.withColumn("party_votes", F.sum("votes").over(by_party))
             .withColumn("national", F.first("party").over(nation)))
    leading = is_leader() == 1
    per_state = ranked.groupBy("state").agg(
        F.first("max_votes").alias("max_votes"),
        F.first("winners").cast("int").alias("leaders"),
        F.max(F.when(leading, F.col("party"))).alias("sole_leader"),
        F.first("national").alias("national"),
        F.first("electors").alias("electors"))
    return per_state.select(
        "state", "max_votes", "leaders", (F.col("leaders") > 1).alias("tied"),
        award_party("leaders", "sole_leader", F.col("national")).alias("awarded_party"),
        "electors")


def state_elector_awards(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Who is awarded each participating state's electors under the tie rule."""
    return awards_from_tally(participating_tally(ballots, electors))


def electoral_totals_tiebreak(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Electors per party when a shared lead goes to the national winner."""
    return sum_electors(state_elector_awards(ballots, electors), "awarded_party")


def tied_states(ballots: DataFrame) -> DataFrame:
    """States whose top count is shared, with the tied parties in order
    (a NULL party as a NULL element, last)."""
    counts = state_party_counts(ballots)
    lead = counts.withColumn("max_votes", F.max("votes").over(Window.partitionBy("state")))
    leaders = lead.where(F.col("votes") == F.col("max_votes"))
    agg = leaders.groupBy("state").agg(
        F.first("max_votes").alias("max_votes"),
        F.count(F.lit(1)).cast("int").alias("leaders"),
        F.array_sort(F.collect_list("party")).alias("named"),
        F.max(F.col("party").isNull()).alias("has_null"))
    parties = F.when(F.col("has_null"),
                     F.concat(F.col("named"), F.array(F.lit(None).cast("string")))
                     ).otherwise(F.col("named"))
    return agg.where(F.col("leaders") >= 2).select(
        "state", "max_votes", "leaders", parties.alias("tied_parties"))


def elector_coverage(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Reconcile ballot state names with the elector table."""
    counts = ballots.groupBy(F.col(STATE).alias("b_state")).agg(
        F.count(F.lit(1)).alias("ballots"), F.count(F.when(is_valid(), 1)).alias("valid_ballots"))
    e = electors.select(F.col("state").alias("e_state"), "electors")
    joined = counts.join(bounded_broadcast(e), F.col("b_state") == F.col("e_state"), "full")
    status = (F.when(F.col("b_state").isNotNull() & F.col("e_state").isNotNull(), "matched")
              .when(F.col("e_state").isNull(), "no_electors").otherwise("no_ballots"))
    in_ballots = F.col("ballots").isNotNull()
    return joined.select(
        F.when(in_ballots, F.col("b_state")).otherwise(F.col("e_state")).alias("state"),
        F.coalesce("ballots", F.lit(0)).alias("ballots"),
        F.coalesce("valid_ballots", F.lit(0)).alias("valid_ballots"),
        "electors",
        F.when(~in_ballots, F.lit("no_ballots")).otherwise(status).alias("status"))


def popular_vs_electoral(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Per party: national votes and share beside electors won under the tie rule."""
    tally = materialize(vote_tally(ballots))
    popular = tally.groupBy("party").agg(F.sum("votes").alias("votes"))
    participating = tally.where(F.col("state").isNotNull()).join(
        bounded_broadcast(electors.select("state", "electors")), "state")
    won = (awards_from_tally(participating)
           .groupBy(F.col("awarded_party").alias("w_party"))
           .agg(F.sum("electors").alias("won")))
    joined = popular.join(won, popular["party"].eqNullSafe(won["w_party"]), "full")
    everyone = Window.partitionBy()
    votes = F.coalesce(F.col("votes"), F.lit(0))
    electors_won = F.coalesce(F.col("won"), F.lit(0))
    return joined.select(
        F.when(F.col("votes").isNotNull(), F.col("party")).otherwise(F.col("w_party")).alias("party"),
        votes.alias("votes"),
        percentage(votes, F.sum(votes).over(everyone)).alias("vote_share"),
        electors_won.alias("electors"),
        percentage(electors_won, F.sum(electors_won).over(everyone)).alias("elector_share"))


def tipping_point_state(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """The state that carries the overall elector winner past half of all
    electors, its states ranked from safest to closest."""
    tally = materialize(participating_tally(ballots, electors))
    awards = materialize(awards_from_tally(tally))
    totals = (awards.groupBy(F.col("awarded_party").alias("party"))
              .agg(F.sum("electors").alias("won")))
    winner = totals.orderBy(F.col("won").desc(), F.col("party").asc_nulls_last()).limit(1)
    w_party = winner.select("party").scalar()
    mine = awards.where(F.col("awarded_party").eqNullSafe(w_party))
    per_state = tally.groupBy("state").agg(
        F.sum("votes").alias("state_votes"),
        F.coalesce(F.sum(F.when(F.col("party").eqNullSafe(w_party), F.col("votes"))), F.lit(0))
        .alias("own"),
        F.coalesce(F.max(F.when(~F.col("party").eqNullSafe(w_party), F.col("votes"))), F.lit(0))
        .alias("best_other"))
    ranked = (mine.join(per_state, "state")
              .withColumn("margin", percentage(F.col("own") - F.col("best_other"), F.col("state_votes"))))
    order = Window.orderBy(F.col("margin").desc(), F.col("state").asc())
    # All elector rows, not only participating ones, set the majority line.
    half = electors.agg(F.sum("electors")).scalar()
    cum = ranked.withColumn("cumulative_electors",
                            F.sum("electors").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    over = cum.where(F.col("cumulative_electors") * 2 > half)
    first = over.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return first.select("state", F.col("awarded_party").alias("party"), "margin",
                        "cumulative_electors")


def uniform_swing_scenarios(ballots: DataFrame, electors: DataFrame,
                            low: int = -10, high: int = 10) -> DataFrame:
    """Two-party elector totals if every state's Republican share moved by
    ``s`` points, for each integer ``s`` from ``low`` to ``high``."""
    party = F.col(PARTY)
    two = (ballots.where(is_valid() & party.isin("Republican", "Democrat"))
           .groupBy(F.col(STATE).alias("state")).agg(
               F.count(F.when(party == "Republican", 1)).alias("r"),
               F.count(F.when(party == "Democrat", 1)).alias("d")))
    states = two.join(bounded_broadcast(electors.select("state", "electors")), "state") \
                .where((F.col("r") + F.col("d")) > 0)
    # Every swing has a row, also when no state takes part.
    swings = (ballots.sparkSession.range(low, high + 1).withColumnRenamed("id", "swing")
              .join(states, F.lit(True), "left"))
    lhs = F.col("r") * 100 + F.col("swing") * (F.col("r") + F.col("d"))
    rhs = (F.col("r") + F.col("d")) * 50
    e = F.col("electors")
    return swings.groupBy(F.col("swing").cast("int").alias("swing")).agg(
        F.coalesce(F.sum(F.when(lhs > rhs, e)), F.lit(0)).alias("republican_electors"),
        F.coalesce(F.sum(F.when(lhs < rhs, e)), F.lit(0)).alias("democrat_electors"),
        F.coalesce(F.sum(F.when(lhs == rhs, e)), F.lit(0)).alias("tied_electors"))


def votes_per_elector(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Valid ballots per elector in each elector state, and its weight
    relative to the national ballots per elector."""
    valid = (ballots.where(is_valid()).groupBy(F.col(STATE).alias("state"))
             .agg(F.count(F.lit(1)).alias("valid_ballots")))
    e = electors.select("state", "electors")
    joined = e.join(valid, "state", "left").withColumn(
        "valid_ballots", F.coalesce("valid_ballots", F.lit(0)))
    everyone = Window.partitionBy()
    national = F.try_divide(F.sum("valid_ballots").over(everyone).cast("double"),
                            F.sum("electors").over(everyone).cast("double"))
    per = F.try_divide(F.col("valid_ballots").cast("double"), F.col("electors").cast("double"))
    return joined.select("state", "valid_ballots", "electors",
                         per.alias("ballots_per_elector"),
                         F.when(per != 0, national / per).alias("relative_weight"))


def electoral_totals_from_ballots(ballots: DataFrame, electors: DataFrame) -> DataFrame:
    """Electoral totals from the state winners computed from the ballots."""
    return electoral_totals(winners_from_counts(state_party_counts(ballots)), electors)


__all__ = [
    "electoral_totals", "electoral_totals_from_ballots", "electoral_totals_tiebreak",
    "state_elector_awards", "national_winner", "tied_states", "elector_coverage",
    "popular_vs_electoral", "tipping_point_state", "uniform_swing_scenarios",
    "votes_per_elector", "participating_tally", "awards_from_tally", "vote_tally",
]

# Reference SQL (DuckDB).
_TALLY = """t AS (SELECT b.state, b.party, b.votes, e.electors FROM
  (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
   FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL) b
  JOIN electors e ON b.state = e.state)"""
_NATIONAL = """nw AS (SELECT party FROM (SELECT party, sum(votes) AS v FROM t GROUP BY party)
  ORDER BY v DESC, party ASC NULLS LAST LIMIT 1)"""
_AWARDS = """a AS (SELECT state, max(votes) AS max_votes,
   count(*) FILTER (WHERE votes = mx) AS leaders,
   max(party) FILTER (WHERE votes = mx) AS sole, any_value(electors) AS electors
 FROM (SELECT *, max(votes) OVER (PARTITION BY state) AS mx FROM t) GROUP BY state),
aw AS (SELECT state, max_votes::BIGINT AS max_votes, leaders::INTEGER AS leaders, leaders > 1 AS tied,
   CASE WHEN leaders > 1 THEN (SELECT party FROM nw) ELSE sole END AS awarded_party,
   electors::BIGINT AS electors FROM a)"""

ELECTORAL_TOTALS_SQL = """
WITH s AS (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST) rn
  FROM s) WHERE rn = 1)
SELECT w.party AS final_party, sum(e.electors)::BIGINT AS electors
FROM w JOIN electors e ON w.state = e.state GROUP BY w.party
"""

STATE_ELECTOR_AWARDS_SQL = "WITH " + _TALLY + ", " + _NATIONAL + ", " + _AWARDS + " SELECT * FROM aw"

ELECTORAL_TOTALS_TIEBREAK_SQL = ("WITH " + _TALLY + ", " + _NATIONAL + ", " + _AWARDS +
    " SELECT awarded_party AS final_party, sum(electors)::BIGINT AS electors FROM aw GROUP BY ALL")

NATIONAL_WINNER_SQL = ("WITH " + _TALLY + " SELECT party, sum(votes)::BIGINT AS votes FROM t "
                       "GROUP BY party ORDER BY votes DESC, party ASC NULLS LAST LIMIT 1")

TIED_STATES_SQL = """
WITH s AS (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL),
l AS (SELECT * FROM (SELECT *, max(votes) OVER (PARTITION BY state) AS mx FROM s) WHERE votes = mx)
SELECT state, any_value(mx)::BIGINT AS max_votes, count(*)::INTEGER AS leaders,
       list(party ORDER BY party ASC NULLS LAST) AS tied_parties
FROM l GROUP BY state HAVING count(*) >= 2
"""

ELECTOR_COVERAGE_SQL = """
WITH c AS (SELECT voter.address.state AS state, count(*) AS ballots,
  count(*) FILTER (WHERE vote.vote_valid = 'Yes') AS valid_ballots FROM ballots GROUP BY ALL)
SELECT state, ballots::BIGINT AS ballots, valid_ballots::BIGINT AS valid_ballots, e.electors,
  CASE WHEN e.state IS NULL THEN 'no_electors' ELSE 'matched' END AS status
FROM c LEFT JOIN electors e USING (state)
UNION ALL
SELECT state, 0::BIGINT, 0::BIGINT, electors, 'no_ballots' FROM electors
WHERE state NOT IN (SELECT state FROM c WHERE state IS NOT NULL)
"""

POPULAR_VS_ELECTORAL_SQL = ("WITH " + _TALLY + ", " + _NATIONAL + ", " + _AWARDS + """,
p AS (SELECT vote.voting_choice.party AS party, count(*) AS votes FROM ballots
      WHERE vote.vote_valid = 'Yes' GROUP BY ALL),
w AS (SELECT awarded_party AS party, sum(electors) AS won FROM aw GROUP BY ALL),
j AS (SELECT CASE WHEN p.votes IS NOT NULL THEN p.party ELSE w.party END AS party,
             coalesce(p.votes, 0) AS votes, coalesce(w.won, 0) AS electors
      FROM p FULL JOIN w ON p.party IS NOT DISTINCT FROM w.party)
SELECT party, votes::BIGINT AS votes, votes::DOUBLE / nullif(sum(votes) OVER (), 0) * 100 AS vote_share,
       electors::BIGINT AS electors,
       electors::DOUBLE / nullif(sum(electors) OVER (), 0) * 100 AS elector_share FROM j
""")

UNIFORM_SWING_SCENARIOS_SQL = """
WITH s AS (SELECT voter.address.state AS state,
  count(*) FILTER (WHERE vote.voting_choice.party = 'Republican') AS r,
  count(*) FILTER (WHERE vote.voting_choice.party = 'Democrat') AS d
  FROM ballots WHERE vote.vote_valid = 'Yes' GROUP BY ALL),
p AS (SELECT s.*, e.electors FROM s JOIN electors e USING (state) WHERE r + d > 0),
g AS (SELECT range::INTEGER AS swing FROM range(-10, 11))
SELECT swing,
  coalesce(sum(electors) FILTER (WHERE 100 * r + swing * (r + d) > 50 * (r + d)), 0)::BIGINT AS republican_electors,
  coalesce(sum(electors) FILTER (WHERE 100 * r + swing * (r + d) < 50 * (r + d)), 0)::BIGINT AS democrat_electors,
  coalesce(sum(electors) FILTER (WHERE 100 * r + swing * (r + d) = 50 * (r + d)), 0)::BIGINT AS tied_electors
FROM g, p GROUP BY swing
"""

VOTES_PER_ELECTOR_SQL = """
WITH v AS (SELECT voter.address.state AS state, count(*) AS n FROM ballots
           WHERE vote.vote_valid = 'Yes' GROUP BY ALL),
j AS (SELECT e.state, coalesce(v.n, 0) AS valid_ballots, e.electors FROM electors e LEFT JOIN v USING (state))
SELECT state, valid_ballots::BIGINT AS valid_ballots, electors,
  valid_ballots::DOUBLE / electors AS ballots_per_elector,
  CASE WHEN valid_ballots > 0 THEN (sum(valid_ballots) OVER ())::DOUBLE / (sum(electors) OVER ())
       / (valid_ballots::DOUBLE / electors) END AS relative_weight
FROM j
"""

TIPPING_POINT_STATE_SQL = ("WITH " + _TALLY + ", " + _NATIONAL + ", " + _AWARDS + """,
wp AS (SELECT awarded_party AS party FROM aw GROUP BY ALL ORDER BY sum(electors) DESC, party ASC NULLS LAST LIMIT 1),
ps AS (SELECT state, sum(votes) AS sv,
   coalesce(sum(votes) FILTER (WHERE party IS NOT DISTINCT FROM (SELECT party FROM wp)), 0) AS own,
   coalesce(max(votes) FILTER (WHERE party IS DISTINCT FROM (SELECT party FROM wp)), 0) AS other
   FROM t GROUP BY state),
m AS (SELECT aw.state, aw.awarded_party AS party, (own - other)::DOUBLE / sv * 100 AS margin, aw.electors
   FROM aw JOIN ps USING (state) WHERE aw.awarded_party IS NOT DISTINCT FROM (SELECT party FROM wp)),
c AS (SELECT *, sum(electors) OVER (ORDER BY margin DESC, state ASC ROWS UNBOUNDED PRECEDING) AS cum FROM m)
SELECT state, party, margin, cum::BIGINT AS cumulative_electors FROM c
WHERE cum * 2 > (SELECT sum(electors) FROM electors) ORDER BY margin DESC, state ASC LIMIT 1
""")
