"""Hand-computed results on a ten-ballot table with invalid flags, NULLs,
an impossible date, a third party, a state without electors and a NULL state."""

from __future__ import annotations

import pytest

from ballotspark.plans import demographics, electoral, results
from ballotspark.sources.lookups import electors_table
from tests.fixtures import edge_ballots


def _set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture()
def ballots(spark):
    return edge_ballots(spark)


def test_state_winners(ballots):
    assert _set(results.state_winners(ballots)) == {
        ("Texas", "Republican", 2, 3, 66.66666666666666), ("Ohio", "Democrat", 1, 2, 50.0),
        ("Vermont", "Green", 1, 1, 100.0), ("Puerto Rico", "Democrat", 1, 1, 100.0)}


def test_avg_age_by_state_party(ballots):
    assert _set(demographics.avg_age_by_state_party(ballots)) == {
        ("Texas", "Republican", 29.0), ("Texas", "Democrat", 48.0), ("Ohio", "Republican", 52.0),
        ("Ohio", "Democrat", None), ("Vermont", "Green", 23.0), ("Puerto Rico", "Democrat", 72.0),
        (None, "Democrat", 23.0)}


def test_national_age_equals_all_voters(ballots):
    assert demographics.national_avg_age(ballots).first()[0] == 40.5
    assert demographics.avg_age_all_voters(ballots).first()[0] == 40.5


def test_leap_day_age_is_days_over_365(ballots):
    ages = {r["_id"][-1]: r["age"] for r in demographics.voter_ages(ballots).collect()}
    assert ages["1"] == 40 and ages["7"] is None


def test_gender_share_by_state(ballots):
    assert _set(demographics.gender_share_by_state(ballots)) == {
        ("Texas", "Female", 2, 4, 50.0), ("Texas", "Male", 2, 4, 50.0), ("Texas", None, 0, 4, 0.0),
        ("Ohio", "Female", 1, 2, 50.0), ("Ohio", "Male", 1, 2, 50.0), ("Vermont", None, 0, 0, None),
        ("Puerto Rico", "Female", 1, 1, 100.0)}


def test_gender_share_total(ballots):
    assert _set(demographics.gender_share_total(ballots)) == {
        ("Female", 4, 50.0), ("Male", 4, 50.0), (None, 0, 0.0)}


def test_electoral_totals_as_recorded(spark, ballots):
    winners = results.state_winners(ballots)
    assert _set(electoral.electoral_totals(winners, electors_table(spark))) == {
        ("Republican", 38), ("Democrat", 18), ("Green", 3)}


def test_electoral_totals_tiebreak(spark, ballots):
    assert _set(electoral.electoral_totals_tiebreak(ballots, electors_table(spark))) == {
        ("Republican", 56), ("Green", 3)}


def test_empty_input_gives_no_totals(spark, ballots):
    empty = ballots.limit(0)
    assert electoral.electoral_totals_tiebreak(empty, electors_table(spark)).count() == 0
    assert electoral.national_winner(empty, electors_table(spark)).count() == 0
    assert demographics.national_avg_age(empty).collect()[0][0] is None


def test_published_sample_share(spark):
    # 240 valid ballots in one state, 127 of them for the winner (made-up voters).
    from tests.fixtures import ballots_from
    rows = [(i, "Utah", "Republican" if i < 127 else "Democrat", "Yes", "Male", "1980-01-01")
            for i in range(240)]
    got = results.state_winners(ballots_from(spark, rows)).first()
    assert tuple(got) == ("Utah", "Republican", 127, 240, 52.916666666666664)
