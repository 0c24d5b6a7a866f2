"""Hand-written rows for rules that reference SQL could misread too."""

from __future__ import annotations

import pytest
from ballotspark.plans import electoral, estimates, generate, results
from ballotspark.sources.tables import scan_documents
from tests.fixtures import ballots_from, edge_ballots


def test_batches_share_no_voter_number(spark):
    states = spark.createDataFrame([("Ohio",), ("Utah",)], "state string")
    ids = [{r.voter_id for r in generate.generate_ballots(states, 500, id_offset=o).collect()} for o in (0, 1, 1000)]
    assert all(len(x) == 1000 for x in ids)
    assert not ids[0] & ids[1] and not ids[0] & ids[2] and not ids[1] & ids[2]


def test_too_large_a_batch_fails_at_once(spark):
    states = spark.createDataFrame([("Ohio",)], "state string")
    with pytest.raises(ValueError):
        generate.generate_ballots(states, 10**9 + 1, batch_ids=2 * 10**9)
    with pytest.raises(ValueError):
        generate.generate_ballots(states, 200_000, batch_ids=100_000)


def test_large_batches_get_more_numbers(spark):
    states = spark.createDataFrame([("Ohio",), ("Utah",)], "state string")
    first, second = (generate.generate_ballots(states, 60_000, id_offset=o).select("voter_id") for o in (0, 1))
    assert first.union(second).distinct().count() == 240_000


def test_declared_schema_holds_for_parquet(spark, scratch):
    full = edge_ballots(spark)
    odd = full.selectExpr("_id", "voting_time", "named_struct('voter_id', voter.voter_id, 'extra', 1) AS voter", "vote")
    odd.write.parquet(scratch + "/odd")
    read = scan_documents(spark, scratch + "/odd")
    assert read.schema["voter"].dataType.fieldNames() == full.schema["voter"].dataType.fieldNames()
    assert read.where("voter.gender IS NOT NULL").count() == 0
    assert read.where("voter.voter_id IS NOT NULL").count() == full.count()


def test_empty_input_keeps_fixed_rows(spark):
    none = edge_ballots(spark).limit(0)
    electors = spark.createDataFrame([("Ohio", 18)], "state string, electors long")
    swings = electoral.uniform_swing_scenarios(none, electors).collect()
    assert sorted(r.swing for r in swings) == list(range(-10, 11))
    assert {r.republican_electors + r.democrat_electors + r.tied_electors for r in swings} == {0}
    assert [tuple(r) for r in results.ballot_count_rollup(none).collect()] == [(0, None, None, None, 0)]


def test_copies_of_a_document_are_sampled_one_by_one(spark):
    copies = ballots_from(spark, [(1, "Ohio", "Democrat", "Yes", "Male", "1970-01-01")] * 2000)
    sampled = estimates.sampled_state_shares(copies, fraction=0.5).first().sampled
    assert 800 < sampled < 1200


def test_raked_shares_meet_known_margins(spark):
    rows = [("Ohio", "Democrat", "Female")] * 30 + [("Ohio", "Republican", "Male")] * 10
    ballots = ballots_from(spark, [(i, s, p, "Yes", g, "1970-01-01") for i, (s, p, g) in enumerate(rows)])
    got = estimates.raked_vote_shares(ballots, gender_target={"Female": 0.5, "Male": 0.5}).collect()
    assert {r.party: round(r.raked_share, 6) for r in got} == {"Democrat": 50.0, "Republican": 50.0}


def test_turnout_counts_exact_state_names(spark):
    roll = spark.createDataFrame([("Texas", 4), ("Ohio", 0), ("Utah", 9)], "state string, registered long")
    got = {r.state: (r.valid_ballots, r.turnout) for r in results.turnout_by_state(edge_ballots(spark), roll).collect()}
    assert got == {"Texas": (3, 75.0), "Ohio": (2, None), "Utah": (0, 0.0)}
