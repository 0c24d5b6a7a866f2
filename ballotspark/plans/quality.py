"""Data-quality checks over the ballot store and the lookup tables.

Copies of one document (same ``_id``) are collapsed with an aggregation keyed by
``_id``; voter-level questions then aggregate by voter number.  Both are
partial/final hash aggregations, so a document or voter that holds a large
share of the rows is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.functions.dates import strict_date
from ballotspark.operators.flatten import flatten_all
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.operators.reuse import materialize
from ballotspark.plans.results import winners_from_counts
from ballotspark.schema import FLAT_FIELDS, GENDER, PARTY, STATE, VALIDITY, VOTER_ID, VOTING_DATE, BIRTH_DATE

# Strict stored voting time: date, one blank, time with exactly six fraction digits.
STORED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"
# Leading or trailing white space, Unicode-aware.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def dedup_ballots(ballots: DataFrame) -> DataFrame:
    """One row per document id (copies of a document are identical), as the
    17 flat columns."""
    return flatten_all(ballots).dropDuplicates(["_id"])


def duplicate_documents(ballots: DataFrame) -> DataFrame:
    """Document ids stored more than once, their copy count and whether all
    copies are equal in every column (NULLs equal)."""
    # The ids alone are counted first, so only repeated documents are read whole.
    repeated = materialize(ballots.groupBy(F.col("_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("copies"))
                           .where(F.col("copies") >= 2))
    doc = F.to_json(F.struct(*ballots.columns), {"ignoreNullFields": "false"})
    return (ballots.join(bounded_broadcast(repeated, 1_000_000), F.col("_id").eqNullSafe(F.col("repeated_id")))
            .groupBy("_id", "copies").agg((F.min(doc) == F.max(doc)).alias("identical")))


def _documents(ballots: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per ``_id`` with the given flat fields."""
    return ballots.select(F.col("_id"), *[F.col(p).alias(a) for a, p in fields.items()]) \
                  .dropDuplicates(["_id"])


def repeat_voters(ballots: DataFrame) -> DataFrame:
    """Voter numbers on two or more distinct documents, with where they voted."""
    docs = _documents(ballots, {"voter_id": VOTER_ID, "valid": VALIDITY, "state": STATE}) \
        .where(F.col("voter_id").isNotNull())
    return (docs.groupBy("voter_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(is_valid(F.col("valid")), 1)).alias("valid_documents"),
        F.array_sort(F.collect_set("state")).alias("states"))
        .where(F.col("documents") >= 2))


def voter_identity_conflicts(ballots: DataFrame) -> DataFrame:
    """Voter numbers whose documents disagree on names or birth date."""
    docs = _documents(ballots, {"voter_id": VOTER_ID, "first_name": "voter.first_name",
                                "last_name": "voter.last_name", "birth_date": BIRTH_DATE}) \
        .where(F.col("voter_id").isNotNull())
    identity = F.struct("first_name", "last_name", "birth_date")
    return (docs.groupBy("voter_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(identity).alias("identities"))
        .where(F.col("identities") >= 2))


def state_winners_deduplicated(ballots: DataFrame) -> DataFrame:
    """State winners counting each document once and, per voter number, only
    the valid document with the smallest id (the first stored)."""
    # One aggregation does both: a voter number keeps its smallest document id;
    # a document without a voter number is its own group (copies collapse).
    valid = ballots.where(is_valid()).select(
        "_id", F.col(VOTER_ID).alias("voter_id"), F.col(STATE).alias("state"),
        F.col(PARTY).alias("party"))
    doc_key = F.when(F.col("voter_id").isNull(), F.col("_id"))
    counted = (valid.groupBy("voter_id", doc_key.alias("_doc"))
               .agg(F.min(F.struct("_id", "state", "party")).alias("d"))
               .select("d._id", "d.state", "d.party"))
    counts = (counted.where(F.col("state").isNotNull())
              .groupBy("state", "party").agg(F.count(F.lit(1)).alias("votes")))
    return winners_from_counts(counts)


def state_keys(state_codes: DataFrame) -> DataFrame:
    names = state_codes.select(F.lower("state").alias("key"), F.col("state").alias("canonical"))
    codes = state_codes.select(F.lower("state_code").alias("key"), F.col("state").alias("canonical"))
    return names.unionByName(codes).dropDuplicates(["key"])


def normalize_state_names(ballots: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Each raw state spelling, its canonical name (case and surrounding blanks
    ignored, postal codes accepted) and how many ballots carry it."""
    raw = ballots.groupBy(F.col(STATE).alias("raw_state")).agg(F.count(F.lit(1)).alias("ballots"))
    key = F.lower(F.regexp_replace("raw_state", EDGE_SPACE, ""))
    keyed = raw.withColumn("key", key)
    joined = keyed.join(bounded_broadcast(state_keys(state_codes)), "key", "left")
    return joined.select("raw_state", F.col("canonical").alias("state"), "ballots")


def data_quality_profile(ballots: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and value lengths of every ballot field."""
    long = ballots.unpivot([], [F.col(p).alias(p) for p in FLAT_FIELDS.values()], "field", "value")
    return long.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count("value")).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"))


def validate_ballots(ballots: DataFrame, state_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check each ballot against the field domains.

    Returns ``(quarantine, accepted)``: ``quarantine`` has ``_id`` and the
    sorted reasons of each failing row; ``accepted`` holds the passing rows
    unchanged.
    """
    checked = check_ballots(ballots, state_codes)
    quarantine = checked.where(F.col("outcome") == "quarantined").select("_id", "reasons")
    accepted = checked.where(F.col("outcome") == "accepted").select(*ballots.columns)
    return quarantine, accepted


def check_ballots(ballots: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every ballot with ``reasons`` (its failed checks, ascending) and
    ``outcome`` (``accepted`` or ``quarantined``), in one pass.

    Writing this once, partitioned by ``outcome``, gives both the accepted and
    the quarantine table from a single scan of the store.
    """
    known = bounded_broadcast(state_codes.select(F.col("state").alias("_known_state"))
                              .dropDuplicates())
    tagged = ballots.join(known, F.col(STATE) == F.col("_known_state"), "left")
    party_blank = F.regexp_replace(F.col(PARTY), EDGE_SPACE, "") == ""
    time_ok = (F.col("voting_time").rlike(STORED_TIME_PATTERN)
               & F.try_to_timestamp(F.col("voting_time"), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")).isNotNull())
    checks = [  # in ascending order of reason name
        ("bad_birth_date", strict_date(F.col(BIRTH_DATE)).isNull()),
        ("bad_gender", ~F.coalesce(F.col(GENDER).isin("Male", "Female"), F.lit(False))),
        ("bad_state", F.col("_known_state").isNull()),
        ("bad_validity", ~F.coalesce(F.col(VALIDITY).isin("Yes", "No"), F.lit(False))),
        ("bad_voting_date", strict_date(F.col(VOTING_DATE)).isNull()),
        ("bad_voting_time", ~F.coalesce(time_ok, F.lit(False))),
        ("missing_party", F.col(PARTY).isNull() | party_blank),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (tagged.withColumn("reasons", reasons)
            .withColumn("outcome", F.when(F.size("reasons") > 0, F.lit("quarantined"))
                        .otherwise(F.lit("accepted")))
            .select(*ballots.columns, "reasons", "outcome"))


def _check(name: str, failures):
    return F.struct(F.lit(name).alias("check_name"),
                    F.coalesce(failures.cast("long"), F.lit(0).cast("long")).alias("failures"))


def electors_check(electors: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Five checks of the elector table, one row each, ``passed`` when no failure."""
    per_state = electors.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_state.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).scalar()
    names = state_codes.select(F.col("state").alias("_code_state")).dropDuplicates()
    unknown = electors.join(bounded_broadcast(names), F.col("state") == F.col("_code_state"), "left_anti") \
                      .agg(F.count(F.lit(1))).scalar()
    summary = electors.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("electors"), F.lit(0)).alias("total"),
        F.count(F.when(F.col("electors").isNull() | (F.col("electors") < 3), 1)).alias("small"))
    checks = summary.select(F.explode(F.array(
        _check("row_count_51", F.when(F.col("rows") == 51, 0).otherwise(1)),
        _check("total_538", F.when(F.col("total") == 538, 0).otherwise(1)),
        _check("unique_states", repeated),
        _check("min_3_electors", F.col("small")),
        _check("names_in_state_codes", unknown),
    )).alias("c")).select("c.*")
    return checks.select("check_name", (F.col("failures") == 0).alias("passed"), "failures")


# Reference SQL (DuckDB).
_FLAT17 = ", ".join(f"{p} AS {a}" for a, p in FLAT_FIELDS.items()).replace(
    "vote.election.type", 'vote.election."type"').replace("vote.election.year", 'vote.election."year"')

DEDUP_BALLOTS_SQL = f"SELECT DISTINCT ON (_id) {_FLAT17} FROM ballots"

DUPLICATE_DOCUMENTS_SQL = """
SELECT _id, count(*)::BIGINT AS copies, count(DISTINCT to_json(b)) = 1 AS identical
FROM ballots b GROUP BY _id HAVING count(*) >= 2
"""

REPEAT_VOTERS_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, voter.voter_id AS voter_id, vote.vote_valid AS valid,
                  voter.address.state AS state FROM ballots)
SELECT voter_id, count(*)::BIGINT AS documents, count(*) FILTER (WHERE valid = 'Yes')::BIGINT AS valid_documents,
       coalesce(list(DISTINCT state ORDER BY state) FILTER (WHERE state IS NOT NULL), []) AS states
FROM d WHERE voter_id IS NOT NULL GROUP BY voter_id HAVING count(*) >= 2
"""

VOTER_IDENTITY_CONFLICTS_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, voter.voter_id AS voter_id, voter.first_name AS f,
                  voter.last_name AS l, voter.birth_date AS b FROM ballots)
SELECT voter_id, count(*)::BIGINT AS documents, count(DISTINCT (f, l, b))::BIGINT AS identities
FROM d WHERE voter_id IS NOT NULL GROUP BY voter_id HAVING count(DISTINCT (f, l, b)) >= 2
"""

STATE_WINNERS_DEDUPLICATED_SQL = """
WITH d AS (SELECT DISTINCT ON (_id) _id, voter.voter_id AS voter_id, voter.address.state AS state,
                  vote.voting_choice.party AS party FROM ballots WHERE vote.vote_valid = 'Yes'),
k AS (SELECT * FROM d WHERE voter_id IS NULL
      UNION ALL
      SELECT _id, voter_id, state, party FROM (SELECT *, row_number() OVER (PARTITION BY voter_id ORDER BY _id) AS rn
                     FROM d WHERE voter_id IS NOT NULL) WHERE rn = 1),
t AS (SELECT state, party, count(*) AS votes FROM k WHERE state IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(votes) OVER (PARTITION BY state) AS total_votes,
             row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST) AS rn FROM t)
SELECT state, party, votes::BIGINT AS votes, total_votes::BIGINT AS total_votes,
       votes::DOUBLE / total_votes * 100 AS percentage FROM r WHERE rn = 1
"""

NORMALIZE_STATE_NAMES_SQL = """
WITH r AS (SELECT voter.address.state AS raw_state, count(*) AS ballots FROM ballots GROUP BY ALL),
k AS (SELECT DISTINCT lower(state) AS key, state FROM state_codes
      UNION SELECT DISTINCT lower(state_code), state FROM state_codes)
SELECT raw_state, k.state, ballots::BIGINT AS ballots FROM r
LEFT JOIN k ON lower(regexp_replace(raw_state, '^\\s+|\\s+$', '', 'g')) = k.key
"""

DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS field, count(*)::BIGINT AS rows, (count(*) - count({q}))::BIGINT AS nulls, "
    f"count(DISTINCT {q})::BIGINT AS distinct_values, min(length({q}))::INTEGER AS min_length, "
    f"max(length({q}))::INTEGER AS max_length FROM ballots"
    for p, q in ((p, p.replace("election.type", 'election."type"').replace("election.year", 'election."year"'))
                 for p in FLAT_FIELDS.values()))

ELECTORS_CHECK_SQL = """
SELECT 'row_count_51' AS check_name, count(*) = 51 AS passed, (count(*) <> 51)::BIGINT AS failures FROM electors
UNION ALL SELECT 'total_538', coalesce(sum(electors), 0) = 538, (coalesce(sum(electors), 0) <> 538)::BIGINT FROM electors
UNION ALL SELECT 'unique_states', coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0,
   coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT FROM (SELECT state, count(*) AS n FROM electors GROUP BY state)
UNION ALL SELECT 'min_3_electors', count(*) FILTER (WHERE electors IS NULL OR electors < 3) = 0,
   count(*) FILTER (WHERE electors IS NULL OR electors < 3)::BIGINT FROM electors
UNION ALL SELECT 'names_in_state_codes', count(*) = 0, count(*)::BIGINT FROM electors
   WHERE state IS NULL OR state NOT IN (SELECT state FROM state_codes)
"""

VALIDATE_BALLOTS_SQL = """
WITH c AS (SELECT _id, list_filter([
  CASE WHEN voter.birth_date IS NULL OR NOT regexp_full_match(voter.birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(voter.birth_date, '%Y-%m-%d') IS NULL THEN 'bad_birth_date' END,
  CASE WHEN voter.gender IS NULL OR voter.gender NOT IN ('Male', 'Female') THEN 'bad_gender' END,
  CASE WHEN voter.address.state IS NULL OR voter.address.state NOT IN (SELECT state FROM state_codes) THEN 'bad_state' END,
  CASE WHEN vote.vote_valid IS NULL OR vote.vote_valid NOT IN ('Yes', 'No') THEN 'bad_validity' END,
  CASE WHEN vote.voting_date IS NULL OR NOT regexp_full_match(vote.voting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(vote.voting_date, '%Y-%m-%d') IS NULL THEN 'bad_voting_date' END,
  CASE WHEN voting_time IS NULL OR NOT regexp_full_match(voting_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}')
            OR try_strptime(voting_time, '%Y-%m-%d %H:%M:%S.%f') IS NULL THEN 'bad_voting_time' END,
  CASE WHEN vote.voting_choice.party IS NULL OR trim(vote.voting_choice.party) = '' THEN 'missing_party' END
  ], lambda x: x IS NOT NULL) AS reasons FROM ballots)
SELECT _id, reasons FROM c WHERE len(reasons) > 0
"""
