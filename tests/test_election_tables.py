"""New electors, the forecast and the split of ballots from voters.  Made-up rows where no table is named."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ballotspark import jobs
from ballotspark.plans import apportionment, forecast
from ballotspark.sources.tables import read_ballots
from tests.conftest import data_dir
from tests.fixtures import ballots_from


def test_electors_one_by_one(spark):
    """Equal claims go by name; a state without voters keeps the least number."""
    voters = {"A": 1000, "B": 1000, "C": 2000, "D": 0, "E": 4000, "F": 3_000_000_000}
    for total in (18, 25, 60):
        electors = {s: total // 6 + (i < total % 6) for i, s in enumerate("ABCDEF")}
        want = dict.fromkeys("ABCDEF", 3)
        for _ in range(total - 18):         # squares compared as fractions
            best = "A"
            for s in "BCDEF":
                a, b = ((want[x] - 2) * (want[x] - 1) for x in (best, s))
                if voters[s] ** 2 * a > voters[best] ** 2 * b:
                    best = s
            want[best] += 1
        got = apportionment.reapportion(spark.createDataFrame(list(electors.items()), "state string, electors long"),
                                        spark.createDataFrame([x for x in voters.items() if x[0] != "D"], "state string, registered long"))
        assert {r.state: r.new_electors for r in got.collect()} == want


def test_forecast_like_one_ballot_after_the_other(spark):
    def ballot(i, state, party, time):
        return {"doc_id": i, "state": state, "party": party, "valid": "Yes", "gender": None, "birth": None, "voting_time": f"2023-06-06 {time}:00"}

    counted = {"Ohio": ["Democrat", "Democrat", "Green", None], "Utah": [], "Iowa": ["Republican"], "Texas": []}
    later = {"Ohio": 6, "Utah": 3, "Iowa": 0, "Texas": 0}
    rows = [(s, p, "12:00") for s, ps in counted.items() for p in ps] + [(s, "Green", "12:01") for s, n in later.items() for _ in range(n)]
    electors = spark.createDataFrame([("Ohio", 5), ("Utah", 2), ("Iowa", 4), ("Texas", 9)], "state string, electors long")
    standings = forecast.state_standings(ballots_from(spark, [ballot(i, *r) for i, r in enumerate(rows)]), electors)
    chances = forecast.state_chances(standings)
    got = {r.electors: r for r in forecast.elector_distribution(chances, electors).collect()}
    rng, n, reached = random.Random(4), 20_000, Counter()
    for _ in range(n):
        won = Counter()
        for state, k in (("Ohio", 5), ("Utah", 2), ("Iowa", 4)):
            votes, urn = Counter(counted[state]), [*counted[state], "Democrat", "Republican"]
            for _ in range(later[state]):
                urn.append(rng.choice(urn))
                votes[urn[-1]] += 1
            won[min(votes, key=lambda p: (-votes[p], p is None, p or ""))] += k
        for party in ("Democrat", "Republican"):
            reached.update((party, i) for i in range(won[party] + 1))
    assert sorted(got) == list(range(21)) and got[0].democrat == got[0].republican == 1
    for i, r in got.items():
        assert abs(r.democrat - reached["Democrat", i] / n) < 0.02 and abs(r.republican - reached["Republican", i] / n) < 0.02


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ballots_apart_from_voters(spark, scratch, folder):
    docs = read_ballots(spark, data_dir(folder)).dropDuplicates(["_id"])
    boxes = [jobs.secret_ballot_split(spark, data_dir(folder), f"{scratch}/{i}").orderBy("ballot_number").collect() for i in "ab"]
    votes = Counter(map(tuple, docs.select("voter.address.state", "vote.vote_valid", "vote.voting_choice.party").collect()))
    for box in boxes:
        assert [r.ballot_number for r in box] == list(range(1, len(box) + 1))
        assert Counter(tuple(r)[1:] for r in box) == votes
    assert [tuple(r) for r in boxes[0]] != [tuple(r) for r in boxes[1]]
    register = spark.read.parquet(f"{scratch}/a/voter_register")
    assert register.exceptAll(docs.select("voter.*", "vote.voting_date")).isEmpty() and register.count() == len(boxes[0])
    assert not {"_id", "voting_time", "voting_location", "ballot_number"} & set(register.columns)
    assert spark.read.parquet(f"{scratch}/a/ballot_box-draws").isEmpty()


def test_forecast_of_stored_ballots_never_rises(spark):
    rows = jobs.election_night_forecast(spark, data_dir("sf0.01")).orderBy("electors").collect()
    assert len(rows) == 539 and rows[0].democrat == rows[0].republican == 1
    assert all(a.democrat >= b.democrat and a.republican >= b.republican for a, b in zip(rows, rows[1:], strict=False))
