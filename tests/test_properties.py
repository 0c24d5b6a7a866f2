"""Properties over randomly generated small ballot tables (made-up voters)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ballotspark.plans import demographics, electoral, results
from ballotspark.sources.lookups import electors_table
from tests.fixtures import ballots_from

STATES = ["Ohio", "Utah", "Texas", "Puerto Rico", "ohio", None]
PARTIES = ["Democrat", "Republican", "Green", None]
ROW = st.tuples(st.sampled_from(STATES), st.sampled_from(PARTIES),
                st.sampled_from(["Yes", "Yes", "Yes", "No", None]),
                st.sampled_from(["Male", "Female", None]),
                st.sampled_from(["1980-01-01", "2001-12-31", "1950-06-07", "bad", None]))
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ballots(spark, rows):
    return ballots_from(spark, [dict(doc_id=i, state=s, party=p, valid=v, gender=g, birth=b)
                                for i, (s, p, v, g, b) in enumerate(rows)])


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_electors_awarded_once_and_rules_agree_without_ties(spark, rows):
    ballots = _ballots(spark, rows)
    electors = electors_table(spark)
    awards = electoral.state_elector_awards(ballots, electors).collect()
    states = [a.state for a in awards]
    assert len(states) == len(set(states))
    recorded = {r.final_party: r.electors for r in electoral.electoral_totals_from_ballots(ballots, electors).collect()}
    tiebreak = {r.final_party: r.electors for r in electoral.electoral_totals_tiebreak(ballots, electors).collect()}
    assert sum(tiebreak.values()) == sum(a.electors for a in awards) == sum(recorded.values())
    if not any(a.tied for a in awards):
        assert recorded == tiebreak


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_shares_sum_to_100_and_national_means_agree(spark, rows):
    ballots = _ballots(spark, rows)
    per_state = {}
    for r in results.state_vote_shares(ballots).collect():
        per_state[r.state] = per_state.get(r.state, 0.0) + r.percentage
    assert all(abs(v - 100.0) < 1e-9 for v in per_state.values())
    a = demographics.national_avg_age(ballots).first()[0]
    b = demographics.avg_age_all_voters(ballots).first()[0]
    assert a == b


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    ballots = _ballots(spark, rows)
    spread = ballots.repartition(parts)
    for fn in (results.state_winners, results.state_margins, demographics.gender_share_by_state):
        assert sorted(map(repr, fn(ballots).collect())) == sorted(map(repr, fn(spread).collect()))
