"""Voters under two numbers, against a comparison of all pairs.  All people are made up."""

from __future__ import annotations

import itertools
import random
import re
from datetime import date

from ballotspark import jobs
from ballotspark.plans.double_voters import misspelt_double_voters, similar_names
from ballotspark.schema import BALLOT_SCHEMA
from ballotspark.sources.tables import read_ballots
from tests.conftest import data_dir


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _expected(rows):
    by_date: dict[str, set] = {}
    for r in rows:
        v, birth = r.voter, r.voter.birth_date if r.voter else None
        if r.vote is None or r.vote.vote_valid != "Yes" or v is None or None in (v.voter_id, birth, v.first_name, v.last_name):
            continue
        try:
            date.fromisoformat(birth if re.fullmatch(r"\d{4}-\d\d-\d\d", birth) else "")
        except ValueError:
            continue
        if v.first_name.strip() and v.last_name.strip():
            by_date.setdefault(birth, set()).add((v.voter_id, f"{v.first_name.strip()} {v.last_name.strip()}".lower()))
    found: dict[tuple, int] = {}
    for people in by_date.values():
        for (a, x), (b, y) in itertools.combinations(sorted(people), 2):
            if a != b and abs(len(x) - len(y)) <= 2 and (d := _distance(x, y)) <= 2:
                found[a, b] = min(d, found.get((a, b), 3))
    return sorted((a, b, d) for (a, b), d in found.items())


def test_equals_all_pairs_of_made_up_names(spark):
    """Short names over few letters, so that every way to be two edits apart occurs."""
    rng, rows = random.Random(9), []
    for i in range(700):
        first, last = ("".join(rng.choices("abé漢", k=rng.randrange(1, 4))) for _ in range(2))
        if i % 10 == 0:
            first = rng.choice([None, " ", f" {first.upper()} "])
        voter = (str(rng.randrange(500)), first, last, None, rng.choice(["1980-02-29", "1981-02-28", "1981-02-29"]), None)
        rows.append((str(i), None, voter, (None, None, None, "No" if i % 50 == 1 else "Yes", None)))
    ballots = spark.createDataFrame(rows, BALLOT_SCHEMA)
    want = _expected(ballots.collect())
    assert len(want) > 1000 and sorted(map(tuple, misspelt_double_voters(ballots.union(ballots)).collect())) == want


def test_equals_all_pairs_of_stored_ballots(spark):
    for folder in ("sf0.01", "odd"):
        want = _expected(read_ballots(spark, data_dir(folder)).collect())
        assert sorted(map(tuple, jobs.misspelt_double_voters(spark, data_dir(folder)).collect())) == want


def test_distances_are_worked_out_only_for_names_with_nearly_the_same_letters(spark):
    """On a full voter roll, most names that share a piece are far apart."""
    names = spark.createDataFrame([(date(1980, 2, 29), "ana lee"), (date(1980, 2, 29), "anna leo"), (date(1981, 2, 28), "ana leo")],
                                  "birth date, name string")
    found = similar_names(names)
    assert [tuple(r) for r in found.collect()] == [(date(1980, 2, 29), "anna leo", "ana lee", 2)]
    join = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line)
    assert 0 < join.find("bit_count") < join.find("levenshtein")
