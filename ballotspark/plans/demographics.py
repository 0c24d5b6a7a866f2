"""Voter age and gender breakdowns.

Ages and genders are computed over all ballots, valid or not, unless a query
says otherwise.  Quantiles are exact: ages are whole numbers, so a count per
(state, age) is a small table and the quantile is read off its running sum,
without sorting the ballots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid, percentage
from ballotspark.functions.dates import age_band, age_years, strict_date, voter_age
from ballotspark.schema import BIRTH_DATE, GENDER, PARTY, STATE, VALIDITY, VOTING_DATE


def with_voter_age(ballots: DataFrame) -> DataFrame:
    """Keep the ballot columns and add the parsed ``voting_date`` and ``birth_date`` and the
    ``age`` in years between them."""
    return (ballots.withColumns({"voting_date": strict_date(F.col(VOTING_DATE)), "birth_date": strict_date(F.col(BIRTH_DATE))})
            .withColumn("age", age_years(F.col("voting_date"), F.col("birth_date"))))


def voter_ages(ballots: DataFrame) -> DataFrame:
    """Each ballot with its parsed voting date, birth date and age in years."""
    return with_voter_age(ballots).select("_id", "voting_date", "birth_date", "age")


def ballot_cells(ballots: DataFrame) -> DataFrame:
    """Ballots (``n``) per state, party, gender, validity flag and age: all that the result
    tables need, so a refresh reads the ballots once."""
    return ballots.groupBy(
        F.col(STATE).alias("state"), F.col(PARTY).alias("party"), F.col(GENDER).alias("gender"),
        F.col(VALIDITY).alias("vote_valid"), voter_age().alias("age")).agg(F.count(F.lit(1)).alias("n"))


def mean_age_of_cells(cells: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Mean age over the ballots behind ``cells``, per ``keys`` or overall (one row)."""
    known = F.sum(F.when(F.col("age").isNotNull(), F.col("n")))
    return cells.groupBy(*keys).agg((F.sum(F.col("age") * F.col("n")) / known).alias(name))


def mean_by_group(df: DataFrame, keys: list, value, name: str) -> DataFrame:
    """Grouped mean that skips NULLs; a group with only NULLs gives NULL."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def mean_overall(df: DataFrame, value, name: str) -> DataFrame:
    """One-row global mean; empty input gives one NULL row."""
    return df.agg(F.avg(value).alias(name))


def avg_age_by_state_party(ballots: DataFrame) -> DataFrame:
    """Mean age per (state, party) over all ballots; NULL groups kept."""
    return mean_by_group(ballots, [F.col(STATE).alias("state"), F.col(PARTY).alias("party")],
                         voter_age(), "average_age")


def national_avg_age(ballots: DataFrame) -> DataFrame:
    """One row: the mean age over every ballot (not a mean of state means)."""
    return mean_overall(ballots, voter_age(), "national_average_age")


def avg_age_all_voters(ballots: DataFrame) -> DataFrame:
    """The national mean age under its own table and column name."""
    return national_avg_age(ballots).withColumnRenamed(
        "national_average_age", "average_age_all_voters")


def gender_counts_by_state(ballots: DataFrame) -> DataFrame:
    """Non-NULL gender count per (state, gender); the NULL gender counts 0."""
    return (ballots.groupBy(F.col(STATE).alias("state"), F.col(GENDER).alias("gender"))
            .agg(F.count(F.col(GENDER)).alias("count")))


def gender_total_by_state(ballots: DataFrame) -> DataFrame:
    """Ballots with a known gender, per state."""
    return ballots.groupBy(F.col(STATE).alias("state")).agg(F.count(F.col(GENDER)).alias("total"))


def gender_counts(ballots: DataFrame) -> DataFrame:
    """Non-NULL gender count per gender value."""
    return ballots.groupBy(F.col(GENDER).alias("gender")).agg(F.count(F.col(GENDER)).alias("count"))


def gender_total(ballots: DataFrame) -> DataFrame:
    """One row: ballots with a known gender."""
    return ballots.agg(F.count(F.col(GENDER)).alias("total"))


def join_gender_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach each state's gender total to its gender rows (equi-join form of
    the window used by :func:`gender_share_by_state`)."""
    return counts.join(totals, "state")


def gender_shares(counts: DataFrame) -> DataFrame:
    """Add each state's total and the gender's share of it to (state, gender, count) rows."""
    total = F.sum("count").over(Window.partitionBy("state"))
    return (counts.withColumn("total", total)
            .withColumn("percentage", percentage("count", "total")))


def national_gender_shares(counts: DataFrame) -> DataFrame:
    """Add the gender's share of all ballots to (gender, count) rows."""
    # A window over one row per gender value.
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percentage", percentage(F.col("count"), total))


def gender_counts_of_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Ballots per ``keys`` and gender behind ``cells``; the NULL gender counts 0."""
    known = F.when(F.col("gender").isNotNull(), F.col("n")).otherwise(0)
    return cells.groupBy(*keys, "gender").agg(F.sum(known).alias("count"))


def gender_share_by_state(ballots: DataFrame) -> DataFrame:
    """Count and share of each gender within each state (NULL gender counted 0)."""
    return gender_shares(gender_counts_by_state(ballots.where(F.col(STATE).isNotNull())))


def gender_share_total(ballots: DataFrame) -> DataFrame:
    """Count and share of each gender over all ballots."""
    return national_gender_shares(gender_counts(ballots))


def age_band_party_share(ballots: DataFrame) -> DataFrame:
    """Valid votes and share per party within each national age band."""
    counts = (ballots.where(is_valid())
              .groupBy(age_band(voter_age()).alias("age_band"), F.col(PARTY).alias("party"))
              .agg(F.count(F.lit(1)).alias("votes")))
    band_total = F.sum("votes").over(Window.partitionBy("age_band"))
    return counts.withColumn("share", percentage(F.col("votes"), band_total))


def gender_gap_by_state(ballots: DataFrame) -> DataFrame:
    """Democrat share among women and among men, and the gap, per state."""
    g, dem = F.col(GENDER), F.col(PARTY) == "Democrat"
    female, male = g == "Female", g == "Male"
    counts = (ballots.where(is_valid() & F.col(STATE).isNotNull())
              .groupBy(F.col(STATE).alias("state")).agg(
                  F.count(F.when(female, 1)).alias("female_ballots"),
                  F.count(F.when(male, 1)).alias("male_ballots"),
                  F.count(F.when(female & dem, 1)).alias("female_dem"),
                  F.count(F.when(male & dem, 1)).alias("male_dem")))
    fs = percentage("female_dem", "female_ballots")
    ms = percentage("male_dem", "male_ballots")
    return counts.select("state", "female_ballots", "male_ballots",
                         fs.alias("female_dem_share"), ms.alias("male_dem_share"),
                         (fs - ms).alias("gap"))


def age_counts_by_state(ballots: DataFrame) -> DataFrame:
    """Ballots per (state, age) for non-NULL ages: the exact age histogram."""
    return (ballots.select(F.col(STATE).alias("state"), voter_age().alias("age"))
            .where(F.col("age").isNotNull())
            .groupBy("state", "age").agg(F.count(F.lit(1)).alias("k")))


def age_quartiles_by_state(ballots: DataFrame) -> DataFrame:
    """Exact youngest, quartiles, median and oldest age per state.

    The p-quantile is the smallest age whose running count reaches ``p * n``;
    comparisons are made in integers (``4 * cum >= n`` for the first quartile).
    """
    hist = age_counts_by_state(ballots)
    w = Window.partitionBy("state").orderBy("age")
    cum = hist.withColumn("cum", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
              .withColumn("n", F.sum("k").over(Window.partitionBy("state")))

    def q(num: int, den: int):
        return F.min(F.when(F.col("cum") * den >= F.col("n") * num, F.col("age")))

    return cum.groupBy("state").agg(
        F.first("n").alias("n"), F.min("age").alias("min_age"),
        q(1, 4).alias("q1"), q(1, 2).alias("median"), q(3, 4).alias("q3"),
        F.max("age").alias("max_age"))


def approx_age_quantiles(ballots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile age per state (a mergeable
    quantile sketch; rank error about ``1 / accuracy``)."""
    ages = (ballots.select(F.col(STATE).alias("state"), voter_age().alias("age"))
            .where(F.col("age").isNotNull()))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (ages.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("state", "n", F.col("q")[0].cast("int").alias("median_age"),
                    F.col("q")[1].cast("int").alias("p90_age")))


# Reference SQL (DuckDB).  Ages: strict dates, days over 365 truncated.
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
         "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")
AGE_SQL_EXPR = ("trunc(date_diff('day', " + _DATE.format(c="voter.birth_date") + ", "
                + _DATE.format(c="vote.voting_date") + ") / 365)::INTEGER")

VOTER_AGES_SQL = ("SELECT _id, " + _DATE.format(c="vote.voting_date") + " AS voting_date, "
                  + _DATE.format(c="voter.birth_date") + " AS birth_date, "
                  + AGE_SQL_EXPR + " AS age FROM ballots")

AVG_AGE_BY_STATE_PARTY_SQL = (
    "SELECT voter.address.state AS state, vote.voting_choice.party AS party, avg("
    + AGE_SQL_EXPR + ")::DOUBLE AS average_age FROM ballots GROUP BY ALL")

NATIONAL_AVG_AGE_SQL = "SELECT avg(" + AGE_SQL_EXPR + ")::DOUBLE AS national_average_age FROM ballots"
AVG_AGE_ALL_VOTERS_SQL = "SELECT avg(" + AGE_SQL_EXPR + ")::DOUBLE AS average_age_all_voters FROM ballots"

GENDER_SHARE_BY_STATE_SQL = """
SELECT state, gender, cnt::BIGINT AS count, (sum(cnt) OVER (PARTITION BY state))::BIGINT AS total,
       cnt::DOUBLE / nullif(sum(cnt) OVER (PARTITION BY state), 0) * 100 AS percentage
FROM (SELECT voter.address.state AS state, voter.gender AS gender, count(voter.gender) AS cnt
      FROM ballots WHERE voter.address.state IS NOT NULL GROUP BY ALL)
"""

GENDER_SHARE_TOTAL_SQL = """
SELECT gender, cnt::BIGINT AS count, cnt::DOUBLE / nullif(sum(cnt) OVER (), 0) * 100 AS percentage
FROM (SELECT voter.gender AS gender, count(voter.gender) AS cnt FROM ballots GROUP BY ALL)
"""

AGE_BAND_PARTY_SHARE_SQL = """
WITH b AS (SELECT vote.voting_choice.party AS party, """ + AGE_SQL_EXPR + """ AS age
           FROM ballots WHERE vote.vote_valid = 'Yes'),
c AS (SELECT CASE WHEN age IS NULL OR age < 18 THEN 'unknown' WHEN age < 30 THEN '18-29'
                  WHEN age < 45 THEN '30-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band,
             party, count(*) AS votes FROM b GROUP BY ALL)
SELECT age_band, party, votes::BIGINT AS votes,
       votes::DOUBLE / sum(votes) OVER (PARTITION BY age_band) * 100 AS share FROM c
"""

GENDER_GAP_BY_STATE_SQL = """
WITH c AS (SELECT voter.address.state AS state,
  count(*) FILTER (WHERE voter.gender = 'Female') AS f,
  count(*) FILTER (WHERE voter.gender = 'Male') AS m,
  count(*) FILTER (WHERE voter.gender = 'Female' AND vote.voting_choice.party = 'Democrat') AS fd,
  count(*) FILTER (WHERE voter.gender = 'Male' AND vote.voting_choice.party = 'Democrat') AS md
  FROM ballots WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL GROUP BY ALL)
SELECT state, f::BIGINT AS female_ballots, m::BIGINT AS male_ballots,
  fd::DOUBLE / nullif(f, 0) * 100 AS female_dem_share, md::DOUBLE / nullif(m, 0) * 100 AS male_dem_share,
  fd::DOUBLE / nullif(f, 0) * 100 - md::DOUBLE / nullif(m, 0) * 100 AS gap
FROM c
"""

AGE_QUARTILES_BY_STATE_SQL = """
WITH a AS (SELECT voter.address.state AS state, """ + AGE_SQL_EXPR + """ AS age FROM ballots),
h AS (SELECT state, age, count(*) AS k FROM a WHERE age IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(k) OVER (PARTITION BY state ORDER BY age) AS cum,
             sum(k) OVER (PARTITION BY state) AS n FROM h)
SELECT state, any_value(n)::BIGINT AS n, min(age)::INTEGER AS min_age,
  min(age) FILTER (WHERE cum * 4 >= n)::INTEGER AS q1,
  min(age) FILTER (WHERE cum * 2 >= n)::INTEGER AS median,
  min(age) FILTER (WHERE cum * 4 >= 3 * n)::INTEGER AS q3,
  max(age)::INTEGER AS max_age
FROM c GROUP BY state
"""
