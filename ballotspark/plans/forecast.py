"""Forecasting the election while ballots are still coming in.

Ballots that are still out are taken to fall like those already counted, one after the other: each
copies the party of a random earlier one.  Where little is counted, that leaves much open.  Drawing
shares first (Dirichlet) and then all votes at once (multinomial) gives the same distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.functions.dates import voting_timestamp
from ballotspark.plans.electoral import join_electors
from ballotspark.schema import PARTY, STATE

CUTOFF = "2023-06-06 12:00:00"
MAIN_PARTIES = ["Democrat", "Republican"]
DRAWS = 20_000              # standard error of a state's chance at most 0.0036


def state_standings(ballots: DataFrame, electors: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``state, electors, parties, remaining``: counted votes per party at the cutoff, and how many follow."""
    counted = F.col("ts") <= F.lit(cutoff).cast("timestamp_ntz")
    tally = (ballots.where(is_valid() & F.col(STATE).isNotNull())
             .select(F.col(STATE).alias("state"), F.col(PARTY).alias("party"), voting_timestamp("voting_time").alias("ts"))
             .where(F.col("ts").isNotNull()).groupBy("state", "party")
             .agg(F.count(F.when(counted, 1)).alias("votes"), F.count(F.when(~counted, 1)).alias("later")))
    return join_electors(tally, electors).groupBy("state", "electors").agg(
        F.collect_list(F.when(F.col("votes") > 0, F.struct("party", "votes"))).alias("parties"), F.sum("later").alias("remaining"))


def _chances(batches: Iterator[pd.DataFrame], draws: int) -> Iterator[pd.DataFrame]:
    for states in batches:
        rows = []
        for state, electors, parties, remaining in states.itertuples(index=False):
            votes = dict.fromkeys(MAIN_PARTIES, 0) | {p["party"]: p["votes"] for p in parties}
            names = sorted(votes, key=lambda p: (p is None, p or ""))
            counted = np.array([votes[p] for p in names])
            if remaining:
                rng = np.random.default_rng([*state.encode()])
                shares = rng.dirichlet(counted + np.isin(names, MAIN_PARTIES), draws)
                won = np.argmax(counted + rng.multinomial(remaining, shares), axis=1)      # the first of equals
            else:
                won = np.array([np.argmax(counted)])
            chance = np.bincount(won, minlength=len(names)) / len(won)
            rows += [(state, electors, p, c) for p, c in zip(names, chance, strict=True)]
        yield pd.DataFrame(rows, columns=["state", "electors", "party", "chance"])


def state_chances(standings: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``state, electors, party, chance``: how likely each party is to take each state."""
    return standings.mapInPandas(lambda it: _chances(it, draws), "state string, electors long, party string, chance double")


def elector_distribution(chances: DataFrame, electors: DataFrame) -> DataFrame:
    """For every number of electors, the probability that each main party takes at least that many.

    States are added one by one to the distribution of the sum.  They are few, so that happens on the driver.
    """
    total = electors.agg(F.sum("electors")).first()[0] or 0
    states = chances.where(F.col("party").isin(MAIN_PARTIES)).toPandas().sort_values("state")
    tails = []
    for party in MAIN_PARTIES:
        sums = np.zeros(total + 1)
        sums[0] = 1.0
        for k, p in states.loc[states["party"] == party, ["electors", "chance"]].itertuples(index=False):
            moved = np.concatenate([np.zeros(int(k)), sums[:total + 1 - int(k)]])
            sums = sums * (1 - p) + moved * p
        at_least = np.minimum(np.cumsum(sums[::-1])[::-1], 1.0)
        at_least[0] = 1.0
        tails.append(at_least)
    rows = [(i, float(d), float(r)) for i, (d, r) in enumerate(zip(*tails, strict=True))]
    return chances.sparkSession.createDataFrame(rows, "electors long, democrat double, republican double")
