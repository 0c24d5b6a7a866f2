"""Building blocks agree with the forms the queries use."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ballotspark.operators.ranking import top_per_group
from ballotspark.plans import demographics, electoral, results
from ballotspark.sources.lookups import electors_table
from ballotspark.sources.sinks import overwrite_table
from ballotspark.sources.tables import scan_results
from tests.fixtures import edge_ballots


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_join_and_window_totals_agree(spark):
    ballots = edge_ballots(spark)
    tally = results.state_party_counts(ballots)
    joined = results.join_state_totals(tally, results.state_totals_from_tally(tally))
    windowed = results.with_state_totals(tally).drop("percentage")
    assert _bag(joined.select("state", "party", "votes", "total_votes")) == _bag(windowed)
    totals = results.state_vote_totals(ballots).where(F.col("state").isNotNull())
    assert _bag(results.state_totals_from_tally(tally)) == _bag(totals)


def test_gender_building_blocks(spark):
    ballots = edge_ballots(spark).where(F.col("voter.address.state").isNotNull())
    counts = demographics.gender_counts_by_state(ballots)
    joined = demographics.join_gender_totals(counts, demographics.gender_total_by_state(ballots))
    shares = demographics.gender_share_by_state(ballots).drop("percentage")
    assert _bag(joined.select("state", "gender", "count", "total")) == _bag(shares)
    overall = demographics.gender_total(edge_ballots(spark)).first()[0]
    assert overall == sum(r["count"] for r in demographics.gender_counts(edge_ballots(spark)).collect())


def test_state_max_votes_and_tied_leaders(spark):
    tally = electoral.participating_tally(edge_ballots(spark), electors_table(spark))
    maxima = {r.state: r.max_votes for r in electoral.state_max_votes(tally).collect()}
    flagged = electoral.count_tied_leaders(tally).collect()
    assert all(r.max_votes == maxima[r.state] for r in flagged)
    assert {r.state: r.winners for r in flagged} == {"Texas": 1, "Ohio": 2, "Vermont": 1}


def test_scan_results_reads_a_written_table(spark, scratch):
    winners = results.state_winners(edge_ballots(spark))
    overwrite_table(winners, scratch + "/election_results.parquet")
    assert _bag(scan_results(spark, scratch, "election_results")) == _bag(winners)


def test_with_voter_age_keeps_columns_and_top_per_group(spark):
    ballots = edge_ballots(spark)
    aged = demographics.with_voter_age(ballots)
    assert aged.columns == ballots.columns + ["voting_date", "birth_date", "age"]
    top = top_per_group(results.state_party_counts(ballots), ["state"],
                        [F.col("votes").desc(), F.col("party").asc_nulls_last()], n=1)
    assert {r.state: r.party for r in top.collect()} == {
        r.state: r.party for r in results.state_winners(ballots).collect()}
