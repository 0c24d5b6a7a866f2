"""Estimates, sketches and models over the ballots.

The ballots are always reduced by Spark first (sketches, counts per cell);
resampling and reweighting then run on those small per-state summaries, so
their cost grows with the number of states, not with the number of ballots.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.functions.dates import age_band, voter_age
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.operators.reuse import materialize
from ballotspark.schema import GENDER, LOCATION, PARTY, STATE, VOTER_ID


def approx_distinct_voters(ballots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact ballots and an estimated count of distinct voter numbers per state
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return ballots.groupBy(F.col(STATE).alias("state")).agg(
        F.count(F.lit(1)).alias("ballots"),
        F.approx_count_distinct(F.col(VOTER_ID), rsd).alias("distinct_voters"))


def sample_flag(seed: int, fraction: float) -> F.Column:
    """Repeatable Bernoulli draw per row: a hash of the seed, the document id and the
    number ``copy`` that tells copies of one document apart."""
    scale = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), F.col("_id"), F.col("copy")), F.lit(scale)) < F.lit(int(fraction * scale))


def sampled_state_shares(ballots: DataFrame, seed: int = 7, fraction: float = 0.01) -> DataFrame:
    """Democrat share per state from a repeatable ``fraction`` sample of valid ballots."""
    rows = (ballots.where(is_valid() & F.col(STATE).isNotNull())
            .groupBy("_id", F.col(STATE).alias("state"), F.col(PARTY).alias("party"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))))
    counts = rows.where(sample_flag(seed, fraction)).groupBy("state").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count(F.when(F.col("party") == "Democrat", 1)).alias("dem"))
    share = F.col("dem") / F.col("sampled")
    return counts.select("state", "sampled", share.alias("dem_share"),
                         F.sqrt(share * (1 - share) / F.col("sampled")).alias("std_error"))


RESAMPLES = 10_000


def _bootstrap(batches, resamples: int = RESAMPLES, seed: int = 11):
    for pdf in batches:
        p_win = []
        for state, n, d, r in zip(pdf["state"], pdf["n"], pdf["d"], pdf["r"]):
            rng = np.random.default_rng([seed, zlib.crc32(str(state).encode())])
            other = n - d - r
            draws = rng.multinomial(int(n), np.array([d, r, other], dtype=float) / n, size=resamples)
            p_win.append(float((draws[:, 0] > draws[:, 1]).mean()))
        yield pdf.assign(p_dem_win=p_win)


def win_probability_bootstrap(ballots: DataFrame, electors: DataFrame,
                              resamples: int = RESAMPLES) -> DataFrame:
    """Per elector state: the chance the Democrat out-polls the Republican when
    its valid ballots are resampled with replacement.

    Resampling n ballots from a state is a multinomial draw over its
    (Democrat, Republican, other) counts, so only those counts leave Spark's
    aggregation; each state is resampled ``resamples`` times.
    """
    party = F.col(PARTY)
    counts = (ballots.where(is_valid()).groupBy(F.col(STATE).alias("state")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(party == "Democrat", 1)).alias("d"),
        F.count(F.when(party == "Republican", 1)).alias("r"))
        .join(bounded_broadcast(electors.select("state")), "state"))
    probs = counts.mapInPandas(lambda it: _bootstrap(it, resamples),
                               "state string, n long, d long, r long, p_dem_win double")
    return probs.select("state", "n", (F.col("d") / F.col("n")).alias("dem_fraction"),
                        (F.col("r") / F.col("n")).alias("rep_fraction"), "p_dem_win")


def outlier_polling_places(ballots: DataFrame, min_ballots: int = 30,
                           z_limit: float = 3.0) -> DataFrame:
    """Polling places whose Democrat share departs from their state's by more
    than ``z_limit`` standard errors (places with at least ``min_ballots``)."""
    dem = F.when(F.col(PARTY) == "Democrat", 1).otherwise(0)
    places = (ballots.where(is_valid() & F.col(STATE).isNotNull() & F.col(LOCATION).isNotNull())
              .groupBy(F.col(STATE).alias("state"), F.col(LOCATION).alias("voting_location"))
              .agg(F.count(F.lit(1)).alias("ballots"), F.sum(dem).alias("dem")))
    states = places.groupBy("state").agg((F.sum("dem") / F.sum("ballots")).alias("state_dem_share"))
    scored = (places.where(F.col("ballots") >= min_ballots).join(states, "state")
              .withColumn("dem_share", F.col("dem") / F.col("ballots")))
    sp = F.col("state_dem_share")
    z = F.when((sp > 0) & (sp < 1), (F.col("dem_share") - sp)
               / F.sqrt(sp * (1 - sp) / F.col("ballots")))
    return (scored.withColumn("z", z).where(F.abs(F.col("z")) > z_limit)
            .select("state", "voting_location", "ballots", "dem_share", "state_dem_share", "z"))


# ------------------------------------------------------------------ raking
RAKE_TOLERANCE = 1e-9       # largest distance of a margin from its target, as a share of all ballots
RAKE_ROUNDS = 10_000        # more than that means that the state can't meet the targets


def _rake(pdf: pd.DataFrame, gender_target: dict, band_target: dict) -> pd.DataFrame:
    """Iterative proportional fitting of one state's (gender, band) cells, until its margins
    meet the targets.  Targets of groups that the state lacks are shared among the others.  A state
    that can't meet the targets gets no raked shares."""
    cells = pdf.groupby(["g", "band"], as_index=False)["k"].sum()
    k = cells["k"].to_numpy(float)
    margins = []
    for col, target in (("g", gender_target), ("band", band_target)):
        codes, names = pd.factorize(cells[col])
        goal = np.array([target.get(n, 0.0) for n in names])
        margins.append((codes, goal / (goal.sum() or 1.0) * k.sum()))
    w = np.ones(len(cells))
    for _ in range(RAKE_ROUNDS):
        for codes, goal in margins:
            mass = np.bincount(codes, w * k)
            w = w * np.where(mass > 0, goal / np.where(mass > 0, mass, 1.0), 0.0)[codes]
        if all(np.abs(np.bincount(codes, w * k) - goal).max() <= RAKE_TOLERANCE * k.sum() for codes, goal in margins):
            break
    else:
        w = np.zeros(len(cells))
    cells["w"] = w
    out = pdf.merge(cells[["g", "band", "w"]], on=["g", "band"])
    out["weighted"] = out["w"] * out["k"]
    res = out.groupby("party", dropna=False, as_index=False).agg(
        votes=("k", "sum"), weighted=("weighted", "sum"))
    res["share"] = res["votes"] / res["votes"].sum() * 100
    wsum = res["weighted"].sum()
    res["raked_share"] = res["weighted"] / wsum * 100 if wsum > 0 else np.nan
    res.insert(0, "state", pdf["state"].iloc[0])
    return res[["state", "party", "votes", "share", "raked_share"]]


def raked_vote_shares(ballots: DataFrame, gender_target: dict | None = None,
                      band_target: dict | None = None) -> DataFrame:
    """Vote shares per state reweighted so that the state's gender and age-band
    mix matches population targets (raking / iterative proportional fitting).

    Targets map ``Female``/``Male``/``other`` and the age bands to fractions;
    by default they are the national mix of all valid ballots.  Only the
    (state, gender, band, party) cell counts reach the per-state fit.
    """
    g = F.col(GENDER)
    gender_group = F.when(g.isin("Female", "Male"), g).otherwise(F.lit("other"))
    cells = (ballots.where(is_valid() & F.col(STATE).isNotNull())
             .groupBy(F.col(STATE).alias("state"), gender_group.alias("g"),
                      age_band(voter_age()).alias("band"), F.col(PARTY).alias("party"))
             .agg(F.count(F.lit(1)).alias("k")))
    if gender_target is None or band_target is None:
        # National margins: one row per gender group and band (a few rows).
        margins = cells.groupBy("g", "band").agg(F.sum("k").alias("k")).toPandas()
        n = margins["k"].sum() or 1
        gender_target = gender_target or (margins.groupby("g")["k"].sum() / n).to_dict()
        band_target = band_target or (margins.groupby("band")["k"].sum() / n).to_dict()
    gt, bt = dict(gender_target), dict(band_target)
    return cells.groupBy("state").applyInPandas(
        lambda pdf: _rake(pdf, gt, bt),
        "state string, party string, votes long, share double, raked_share double")


# ------------------------------------------------------------------- model
def holdout_flag() -> F.Column:
    """Ballots whose document id ends in 0 or 1 are held out of training."""
    return F.substring(F.col("_id"), -1, 1).isin("0", "1")


def model_frame(ballots: DataFrame) -> DataFrame:
    """Valid two-party ballots, one row per document, with the features."""
    party = F.col(PARTY)
    return (ballots.where(is_valid() & party.isin("Democrat", "Republican"))
            .select("_id",
                    F.coalesce(F.col(STATE), F.lit("∅")).alias("state_f"),
                    F.coalesce(F.col(GENDER), F.lit("∅")).alias("gender_f"),
                    F.coalesce(voter_age(), F.lit(-1)).cast("int").alias("age_f"),
                    (party == "Democrat").cast("double").alias("label"))
            .dropDuplicates(["_id"])
            .withColumn("holdout", holdout_flag()))


STATE_PRIOR = 50.0      # ballots at the national rate that every state starts with


def vote_choice_model(ballots: DataFrame, reg: float = 1e-3) -> DataFrame:
    """P(Democrat) for every two-party ballot from state, gender and age.

    A logistic regression (Spark MLlib) on the state's log-odds, gender and age.  The
    log-odds are drawn towards the national ones by ``STATE_PRIOR`` ballots, so rare
    spellings of a state don't mislead.  Ballots that agree in all three features are
    counted first and the model is fitted on those counts.  Held-out ballots (id ending
    in 0 or 1) are scored, never trained on.  Without training ballots all score 0.5.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    keys = ["state_f", "gender_f", "age_f"]
    data = model_frame(ballots)
    train = F.when(~F.col("holdout"), 1)
    cells = materialize(data.groupBy(*keys).agg(F.count(train).alias("n"),
                                                F.coalesce(F.sum(train * F.col("label")), F.lit(0.0)).alias("dem")))
    n, dem = cells.agg(F.sum("n"), F.sum("dem")).first()
    if not n:
        return data.select("_id", F.lit(0.5).alias("p_democrat"))
    state, rate = Window.partitionBy("state_f"), (dem + 0.5) / (n + 1)
    won = F.sum("dem").over(state) + STATE_PRIOR * rate
    lost = F.sum(F.col("n") - F.col("dem")).over(state) + STATE_PRIOR * (1 - rate)
    features = {"state_odds": F.log(won / lost), "female": (F.col("gender_f") == "Female").cast("double"),
                "male": (F.col("gender_f") == "Male").cast("double"), "no_age": (F.col("age_f") < 0).cast("double"),
                "age": F.when(F.col("age_f").between(0, 120), F.col("age_f") / 100).otherwise(0.0)}
    cells = VectorAssembler(inputCols=list(features), outputCol="features").transform(cells.withColumns(features))
    votes = cells.select("features", F.lit(1.0).alias("label"), F.col("dem").alias("weight")).union(
        cells.select("features", F.lit(0.0), F.col("n") - F.col("dem"))).where("weight > 0")
    model = LogisticRegression(weightCol="weight", regParam=reg).fit(votes)
    scores = model.transform(cells).select(*keys, vector_to_array("probability")[1].alias("p_democrat"))
    return data.join(bounded_broadcast(scores), keys).select("_id", "p_democrat")


# Reference SQL (DuckDB).
OUTLIER_POLLING_PLACES_SQL = """
WITH p AS (SELECT voter.address.state AS state, vote.voting_location AS voting_location, count(*) AS ballots,
  count(*) FILTER (WHERE vote.voting_choice.party = 'Democrat') AS dem FROM ballots
  WHERE vote.vote_valid = 'Yes' AND voter.address.state IS NOT NULL AND vote.voting_location IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(dem) OVER (PARTITION BY state)::DOUBLE / sum(ballots) OVER (PARTITION BY state) AS sp FROM p),
z AS (SELECT state, voting_location, ballots::BIGINT AS ballots, dem::DOUBLE / ballots AS dem_share, sp AS state_dem_share,
  CASE WHEN sp > 0 AND sp < 1 THEN (dem::DOUBLE / ballots - sp) / sqrt(sp * (1 - sp) / ballots) END AS z
  FROM s WHERE ballots >= 30)
SELECT * FROM z WHERE abs(z) > 3
"""
