"""Plan checks: built-in expressions only, one scan, filters and column pruning
reach the Parquet scan."""

from __future__ import annotations

from ballotspark.operators.reuse import materialize
from ballotspark.plans import demographics, results, timeline
from ballotspark.sources.tables import read_ballots
from tests.conftest import data_dir
from tests.fixtures import ballots_from


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_winners_plan(spark):
    df = results.state_winners(read_ballots(spark, data_dir("sf0.01")))
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "EqualTo(vote.vote_valid,Yes)" in plan
    # Only the three leaves the query reads are loaded.
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "voter_id" not in schema and "birth_date" not in schema
    assert "state" in schema and "party" in schema and "vote_valid" in schema


def test_age_queries_stay_in_the_jvm(spark):
    df = demographics.avg_age_by_state_party(read_ballots(spark, data_dir("sf0.01")))
    plan = _plan(df)
    assert "Python" not in plan and plan.count("FileScan parquet") == 1


def test_time_queries_ignore_the_session_time_zone(spark):
    from ballotspark.plans import timeline
    ballots = read_ballots(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        runs = []
        for tz in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            runs.append((sorted(map(tuple, timeline.hourly_ballot_counts(ballots).collect()), key=repr),
                         sorted(map(tuple, results.results_as_of(ballots).collect()), key=repr)))
        assert runs[0] == runs[1] == runs[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_busy_hours_are_spread_over_replay_chunks(spark, monkeypatch):
    """Nine in ten ballots fall into one hour of ten."""
    rows = [(i, "Ohio", ("Democrat", "Republican")[i % 2], "Yes", "Male", "1980-01-01", "2023-06-06",
             f"2023-06-06 {8 + (i // 10 % 10 if i % 10 == 0 else 4):02d}:{i % 60:02d}:{i // 60 % 60:02d}") for i in range(2000)]
    sizes = []

    def store(df):
        if {"chunk", "k"} <= set(df.columns):
            sizes.extend(r["sum(k)"] for r in df.groupBy("state", "chunk").sum("k").collect())
        return materialize(df)
    monkeypatch.setattr(timeline, "materialize", store)
    timeline.lead_changes(ballots_from(spark, rows), rows_per_chunk=100)
    assert sum(sizes) == 2000 and max(sizes) <= 200


def test_only_open_chunks_are_replayed(spark, monkeypatch):
    """One party takes the lead early and is never caught; made-up ballots, one a second."""
    rows = [(i, "Ohio", "Republican" if i % 2 and i < 100 else "Democrat", "Yes", "Male", "1980-01-01", "2023-06-06",
             f"2023-06-06 08:{i // 60:02d}:{i % 60:02d}") for i in range(2000)]
    seen = spark.sparkContext.accumulator(0)
    replay = timeline._replay_chunk

    def count(key, pdf, start):
        seen.add(len(pdf))
        return replay(key, pdf, start)
    monkeypatch.setattr(timeline, "_replay_chunk", count)
    found = timeline.lead_changes(ballots_from(spark, rows), rows_per_chunk=100).collect()
    assert [tuple(r) for r in found] == [("Ohio", 2000, 0, "Democrat")]
    assert 0 < seen.value <= 300
