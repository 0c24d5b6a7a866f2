"""Vote tallies, state winners, shares and margins.

Everything here starts with one aggregation of the ballots (partial and final
hash aggregation, so a hot state is absorbed map-side); ranking, totals and
shares are windows over that small tally, so the ballot scan happens once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid, percentage, top_order
from ballotspark.functions.dates import strict_date, voting_timestamp
from ballotspark.operators.flatten import project_nested
from ballotspark.operators.ranking import rank_within
from ballotspark.schema import (
    BIRTH_DATE, CITY, GENDER, PARTY, STATE, VALIDITY, VOTING_DATE,
)

RESULT_COLUMNS = ["state", "party", "votes", "total_votes", "percentage"]


def valid_ballots(ballots: DataFrame) -> DataFrame:
    """Rows whose validity flag is exactly ``Yes``, with the result fields."""
    return ballots.where(is_valid()).select(
        F.col("_id"), F.col(STATE).alias("state"), F.col(PARTY).alias("party"),
        F.col(GENDER).alias("gender"), F.col(BIRTH_DATE).alias("birth_date"),
        F.col(VOTING_DATE).alias("voting_date"))


def flatten_ballots(ballots: DataFrame) -> DataFrame:
    """The nested fields results use, as flat columns, one row per ballot."""
    return project_nested(ballots, {
        "_id": "_id", "state": STATE, "party": PARTY, "validity": VALIDITY,
        "gender": GENDER, "birth_date": BIRTH_DATE, "voting_date": VOTING_DATE})


def filter_valid(ballots: DataFrame) -> DataFrame:
    """Keep ballots whose validity flag is exactly ``Yes`` (pushed to the scan)."""
    return ballots.where(is_valid())


def vote_tally(ballots: DataFrame) -> DataFrame:
    """Valid ballots per (state, party); NULL state or party is a group."""
    return (filter_valid(ballots)
            .groupBy(F.col(STATE).alias("state"), F.col(PARTY).alias("party"))
            .agg(F.count(F.lit(1)).alias("votes")))


def state_totals_from_tally(tally: DataFrame) -> DataFrame:
    """Re-aggregate a (state, party, votes) tally to (state, total_votes)."""
    return tally.groupBy("state").agg(F.sum("votes").alias("total_votes"))


def join_state_totals(winners: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach each state's total to its rows by an equi-join on ``state``.

    The result queries use :func:`with_state_totals` (a window over the same
    tally) instead, which needs no second pass; this join form serves callers
    whose totals come from elsewhere.
    """
    return winners.join(totals, "state")


def rank_parties(tally: DataFrame, name: str = "rn") -> DataFrame:
    """Number the parties of each state by votes descending, then party
    ascending with NULL last."""
    return rank_within(tally, ["state"], top_order(), name)


def keep_first_rank(ranked: DataFrame, name: str = "rn") -> DataFrame:
    """Keep the rank-1 row of each group and drop the rank column; Spark plans
    the pair as a per-group limit."""
    return ranked.where(F.col(name) == 1).drop(name)


def state_party_counts(ballots: DataFrame) -> DataFrame:
    """The tally restricted to ballots with a known state."""
    return vote_tally(ballots.where(F.col(STATE).isNotNull()))


def state_vote_totals(ballots: DataFrame) -> DataFrame:
    """Valid ballots per state (NULL state a group of its own)."""
    return (filter_valid(ballots)
            .groupBy(F.col(STATE).alias("state"))
            .agg(F.count(F.lit(1)).alias("total_votes")))


def with_state_totals(counts: DataFrame) -> DataFrame:
    """Attach each state's total and the party's share, as a window over the tally."""
    w = Window.partitionBy("state")
    return (counts.withColumn("total_votes", F.sum("votes").over(w))
            .withColumn("percentage", percentage("votes", "total_votes")))


def winners_from_counts(counts: DataFrame) -> DataFrame:
    """One row per state: the top party (ties to ascending party, NULL last),
    its votes, the state total and its share."""
    return keep_first_rank(rank_parties(with_state_totals(counts))).select(*RESULT_COLUMNS)


def state_winners(ballots: DataFrame) -> DataFrame:
    """Per state, the party with the most valid votes and its share."""
    return winners_from_counts(state_party_counts(ballots))


def compare_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Winner, votes and total of each state in two results tables side by side, and whether
    the winner ``changed``; a side without the state is NULL and counts as a change."""
    def side(table, name):
        return table.select(F.col("state").alias(f"_{name}"), F.col("party").alias(f"{name}_party"),
                            F.col("votes").alias(f"{name}_votes"), F.col("total_votes").alias(f"{name}_total"))
    both = side(old, "old").join(side(new, "new"), F.col("_old") == F.col("_new"), "full")
    changed = (F.col("_old").isNull() | F.col("_new").isNull()
               | ~F.col("old_party").eqNullSafe(F.col("new_party")))
    return both.select(F.coalesce("_old", "_new").alias("state"), "old_party", "old_votes", "old_total",
                       "new_party", "new_votes", "new_total", changed.alias("changed"))


def state_party_ranking(ballots: DataFrame) -> DataFrame:
    """Every party in every state with its position by votes (1 = winner)."""
    return rank_within(state_party_counts(ballots), ["state"], top_order(), "position")


def state_vote_shares(ballots: DataFrame) -> DataFrame:
    """Each party's valid votes and percentage share within its state."""
    return with_state_totals(state_party_counts(ballots)).select(*RESULT_COLUMNS)


def _margins(counts: DataFrame) -> DataFrame:
    ranked = rank_within(counts, ["state"], top_order(), "position")
    first, second = F.col("position") == 1, F.col("position") == 2
    return (ranked.groupBy("state").agg(
        F.max(F.when(first, F.col("party"))).alias("winner"),
        F.max(F.when(first, F.col("votes"))).alias("winner_votes"),
        F.max(F.when(second, F.col("party"))).alias("runner_up"),
        F.coalesce(F.max(F.when(second, F.col("votes"))), F.lit(0)).alias("runner_up_votes"),
        F.sum("votes").alias("state_votes"))
        .withColumn("margin_votes", F.col("winner_votes") - F.col("runner_up_votes"))
        .withColumn("margin_points", percentage("margin_votes", "state_votes")))


def state_margins(ballots: DataFrame) -> DataFrame:
    """Winner, runner-up and the winning margin in votes and points per state."""
    return _margins(state_party_counts(ballots)).select(
        "state", "winner", "winner_votes", "runner_up", "runner_up_votes",
        "margin_votes", "margin_points")


def recount_states(ballots: DataFrame, threshold: float = 0.5) -> DataFrame:
    """States whose winning margin is below ``threshold`` points (ties included)."""
    return (_margins(state_party_counts(ballots))
            .where(F.col("margin_points") < F.lit(threshold))
            .select("state", "winner", "runner_up", "margin_votes", "margin_points"))


def invalid_ballot_rate(ballots: DataFrame) -> DataFrame:
    """Per state: all, valid, rejected (``No``) and unrecognised flags, and the
    share of ballots that do not count."""
    flag = F.col(VALIDITY)
    counts = ballots.groupBy(F.col(STATE).alias("state")).agg(
        F.count(F.lit(1)).alias("ballots"),
        F.count(F.when(is_valid(), 1)).alias("valid"),
        F.count(F.when(flag == "No", 1)).alias("rejected"))
    return (counts
            .withColumn("unrecognised", F.col("ballots") - F.col("valid") - F.col("rejected"))
            .withColumn("invalid_rate",
                        percentage(F.col("ballots") - F.col("valid"), F.col("ballots")))
            .select("state", "ballots", "valid", "rejected", "unrecognised", "invalid_rate"))


def national_popular_vote(ballots: DataFrame) -> DataFrame:
    """Valid votes and share per party over the whole country."""
    tally = (ballots.where(is_valid()).groupBy(F.col(PARTY).alias("party"))
             .agg(F.count(F.lit(1)).alias("votes")))
    # The window runs over the per-party aggregate: one row per party value.
    total = F.sum("votes").over(Window.partitionBy())
    return tally.withColumn("share", percentage(F.col("votes"), total))


DEFAULT_CUTOFF = "2023-06-06 20:00:00"


def results_as_of(ballots: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """State winners counting only valid ballots cast at or before ``cutoff``."""
    cast_at = voting_timestamp(F.col("voting_time"))
    limit = F.lit(cutoff).cast("timestamp_ntz")
    counted = ballots.where(F.col(STATE).isNotNull() & is_valid() & (cast_at <= limit))
    return winners_from_counts(vote_tally(counted))


def top_cities_by_ballots(ballots: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` home cities with most valid ballots per state."""
    counts = (ballots.where(is_valid() & F.col(STATE).isNotNull() & F.col(CITY).isNotNull())
              .groupBy(F.col(STATE).alias("state"), F.col(CITY).alias("city"))
              .agg(F.count(F.lit(1)).alias("ballots")))
    ranked = rank_within(counts, ["state"], top_order("ballots", "city"), "position")
    return ranked.where(F.col("position") <= k).select("state", "position", "city", "ballots")


ELECTION_DAY = "2023-06-06"


def early_vote_split(ballots: DataFrame, election_day: str = ELECTION_DAY) -> DataFrame:
    """Valid ballots cast early, on the day, or undated, and the Democrat share
    of the early and on-day groups, per state."""
    d = strict_date(F.col(VOTING_DATE))
    day = F.lit(election_day).cast("date")
    dem = F.col(PARTY) == "Democrat"
    early, on_day = d < day, d == day
    counts = (ballots.where(is_valid() & F.col(STATE).isNotNull())
              .groupBy(F.col(STATE).alias("state")).agg(
                  F.count(F.lit(1)).alias("all"),
                  F.count(F.when(early, 1)).alias("early"),
                  F.count(F.when(on_day, 1)).alias("on_day"),
                  F.count(F.when(early & dem, 1)).alias("early_dem"),
                  F.count(F.when(on_day & dem, 1)).alias("on_day_dem")))
    return counts.select(
        "state", "early", "on_day",
        (F.col("all") - F.col("early") - F.col("on_day")).alias("other"),
        percentage("early_dem", "early").alias("early_dem_share"),
        percentage("on_day_dem", "on_day").alias("on_day_dem_share"))


def ballot_count_rollup(ballots: DataFrame) -> DataFrame:
    """Valid ballots by (state, gender, party) with per-(state, gender),
    per-state and overall subtotals; ``level`` tells a subtotal from a NULL."""
    rolled = (ballots.where(is_valid())
              .rollup(F.col(STATE).alias("state"), F.col(GENDER).alias("gender"),
                      F.col(PARTY).alias("party"))
              .agg(F.count(F.lit(1)).alias("ballots"), F.grouping_id().alias("gid")))
    level = (F.lit(3) - F.bit_count(F.col("gid"))).cast("int")
    levels = rolled.select(level.alias("level"), "state", "gender", "party", "ballots")
    # A rollup of no rows has no total; one more row of 0 ballots gives it.
    none = F.lit(None).cast("string")
    zero = ballots.sparkSession.range(1).select(F.lit(0).alias("level"), *(none.alias(c) for c in ("state", "gender", "party")),
                                                F.lit(0).cast("long").alias("ballots"))
    return (levels.union(zero).groupBy("level", "state", "gender", "party").agg(F.sum("ballots").alias("ballots")))


def turnout_by_state(ballots: DataFrame, registered: DataFrame) -> DataFrame:
    """Valid ballots of each registered state as a percentage of its voters on the roll;
    a state without ballots has 0, one without voters NULL."""
    counts = (ballots.where(is_valid()).groupBy(F.col(STATE).alias("state"))
              .agg(F.count(F.lit(1)).alias("valid_ballots")))
    cast = F.coalesce("valid_ballots", F.lit(0))
    return (registered.select("state", "registered").join(counts, "state", "left")
            .select("state", cast.alias("valid_ballots"), "registered",
                    F.try_divide(cast.cast("double"), F.col("registered").cast("double")).alias("share"))
            .select("state", "valid_ballots", "registered", (F.col("share") * 100).alias("turnout")))


# Reference SQL (DuckDB) over the same tables, used by the tests.
STATE_WINNERS_SQL = """
WITH t AS (
  SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, sum(votes) OVER (PARTITION BY state) AS total_votes,
             row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST) AS rn
      FROM t)
SELECT state, party, votes::BIGINT AS votes, total_votes::BIGINT AS total_votes,
       votes::DOUBLE / total_votes * 100 AS percentage
FROM r WHERE rn = 1
"""

TURNOUT_BY_STATE_SQL = """
SELECT r.state, count(b._id)::BIGINT AS valid_ballots, r.registered,
       count(b._id)::DOUBLE / nullif(r.registered, 0) * 100 AS turnout
FROM registered_voters r LEFT JOIN ballots b ON b.voter.address.state = r.state AND b.vote.vote_valid = 'Yes'
GROUP BY r.state, r.registered
"""

VOTE_TALLY_SQL = """
SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*)::BIGINT AS votes
FROM ballots WHERE vote.vote_valid = 'Yes' GROUP BY ALL
"""

STATE_VOTE_TOTALS_SQL = """
SELECT voter.address.state AS state, count(*)::BIGINT AS total_votes
FROM ballots WHERE vote.vote_valid = 'Yes' GROUP BY ALL
"""

STATE_PARTY_RANKING_SQL = """
SELECT state, party, votes::BIGINT AS votes,
       row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST)::INTEGER AS position
FROM (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
      FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL)
"""

STATE_VOTE_SHARES_SQL = """
SELECT state, party, votes::BIGINT AS votes, (sum(votes) OVER (PARTITION BY state))::BIGINT AS total_votes,
       votes::DOUBLE / sum(votes) OVER (PARTITION BY state) * 100 AS percentage
FROM (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
      FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL)
"""

_MARGINS_CTE = """
WITH t AS (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
           FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST) AS rn FROM t),
m AS (SELECT state,
        max(CASE WHEN rn = 1 THEN party END) AS winner,
        max(CASE WHEN rn = 1 THEN votes END)::BIGINT AS winner_votes,
        max(CASE WHEN rn = 2 THEN party END) AS runner_up,
        coalesce(max(CASE WHEN rn = 2 THEN votes END), 0)::BIGINT AS runner_up_votes,
        sum(votes) AS state_votes
      FROM r GROUP BY state)
"""

STATE_MARGINS_SQL = _MARGINS_CTE + """
SELECT state, winner, winner_votes, runner_up, runner_up_votes,
       (winner_votes - runner_up_votes)::BIGINT AS margin_votes,
       (winner_votes - runner_up_votes)::DOUBLE / state_votes * 100 AS margin_points
FROM m
"""

RECOUNT_STATES_SQL = _MARGINS_CTE + """
SELECT state, winner, runner_up, (winner_votes - runner_up_votes)::BIGINT AS margin_votes,
       (winner_votes - runner_up_votes)::DOUBLE / state_votes * 100 AS margin_points
FROM m WHERE (winner_votes - runner_up_votes)::DOUBLE / state_votes * 100 < 0.5
"""

VALID_BALLOTS_SQL = """
SELECT _id, voter.address.state AS state, vote.voting_choice.party AS party, voter.gender AS gender,
       voter.birth_date AS birth_date, vote.voting_date AS voting_date
FROM ballots WHERE vote.vote_valid = 'Yes'
"""

FLATTEN_BALLOTS_SQL = """
SELECT _id, voter.address.state AS state, vote.voting_choice.party AS party, vote.vote_valid AS validity,
       voter.gender AS gender, voter.birth_date AS birth_date, vote.voting_date AS voting_date
FROM ballots
"""

INVALID_BALLOT_RATE_SQL = """
SELECT voter.address.state AS state, count(*)::BIGINT AS ballots,
       count(*) FILTER (WHERE vote.vote_valid = 'Yes')::BIGINT AS valid,
       count(*) FILTER (WHERE vote.vote_valid = 'No')::BIGINT AS rejected,
       count(*) FILTER (WHERE vote.vote_valid IS NULL OR vote.vote_valid NOT IN ('Yes', 'No'))::BIGINT AS unrecognised,
       (count(*) - count(*) FILTER (WHERE vote.vote_valid = 'Yes'))::DOUBLE / count(*) * 100 AS invalid_rate
FROM ballots GROUP BY ALL
"""

NATIONAL_POPULAR_VOTE_SQL = """
SELECT party, votes::BIGINT AS votes, votes::DOUBLE / sum(votes) OVER () * 100 AS share
FROM (SELECT vote.voting_choice.party AS party, count(*) AS votes FROM ballots
      WHERE vote.vote_valid = 'Yes' GROUP BY ALL)
"""

# Voting times: date, blank or T, time, optional fraction of up to six digits.
VOTING_TIME_SQL_EXPR = """CASE WHEN regexp_full_match(voting_time,
  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  THEN try_strptime(replace(voting_time, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END"""

RESULTS_AS_OF_SQL = """
WITH t AS (SELECT voter.address.state AS state, vote.voting_choice.party AS party, count(*) AS votes
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL
   AND (""" + VOTING_TIME_SQL_EXPR + """) <= TIMESTAMP '2023-06-06 20:00:00'
  GROUP BY ALL),
r AS (SELECT *, sum(votes) OVER (PARTITION BY state) AS total_votes,
             row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST) AS rn FROM t)
SELECT state, party, votes::BIGINT AS votes, total_votes::BIGINT AS total_votes,
       votes::DOUBLE / total_votes * 100 AS percentage
FROM r WHERE rn = 1
"""

TOP_CITIES_BY_BALLOTS_SQL = """
SELECT state, position::INTEGER AS position, city, ballots::BIGINT AS ballots FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY ballots DESC, city ASC) AS position
  FROM (SELECT voter.address.state AS state, voter.address.city AS city, count(*) AS ballots
        FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL
          AND voter.address.city IS NOT NULL GROUP BY ALL))
WHERE position <= 5
"""

EARLY_VOTE_SPLIT_SQL = """
WITH b AS (SELECT voter.address.state AS state, vote.voting_choice.party AS party,
  CASE WHEN regexp_full_match(vote.voting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(vote.voting_date, '%Y-%m-%d')::DATE END AS d
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL)
SELECT state,
  count(*) FILTER (WHERE d < DATE '2023-06-06')::BIGINT AS early,
  count(*) FILTER (WHERE d = DATE '2023-06-06')::BIGINT AS on_day,
  count(*) FILTER (WHERE d IS NULL OR d > DATE '2023-06-06')::BIGINT AS other,
  (count(*) FILTER (WHERE d < DATE '2023-06-06' AND party = 'Democrat'))::DOUBLE
     / nullif(count(*) FILTER (WHERE d < DATE '2023-06-06'), 0) * 100 AS early_dem_share,
  (count(*) FILTER (WHERE d = DATE '2023-06-06' AND party = 'Democrat'))::DOUBLE
     / nullif(count(*) FILTER (WHERE d = DATE '2023-06-06'), 0) * 100 AS on_day_dem_share
FROM b GROUP BY state
"""

BALLOT_COUNT_ROLLUP_SQL = """
SELECT (3 - bit_count(grouping(state, gender, party)::INTEGER))::INTEGER AS level, state, gender, party,
       count(*)::BIGINT AS ballots
FROM (SELECT voter.address.state AS state, voter.gender AS gender, vote.voting_choice.party AS party
      FROM ballots WHERE vote.vote_valid = 'Yes')
GROUP BY ROLLUP (state, gender, party)
"""
