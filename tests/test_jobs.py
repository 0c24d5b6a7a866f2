"""Job-level laws: reruns replace tables, validation partitions the input,
merges and incremental tallies agree with recounts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ballotspark import jobs
from ballotspark.plans import ballot_store, demographics
from ballotspark.plans import feed as feed_plans
from ballotspark.sources.tables import read_ballots, read_feed
from tests.conftest import data_dir
from tests.fixtures import ballots_from
from tests.oracle import assert_same, duck


def _content(spark, path):
    return Counter(tuple(r) for r in spark.read.parquet(path).collect())


def test_refresh_rerun_leaves_identical_tables(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.table_name: r.rows for r in jobs.election_night_refresh(spark, root, scratch).collect()}
    before = {t: _content(spark, f"{scratch}/{t}") for t in first}
    second = {r.table_name: r.rows for r in jobs.election_night_refresh(spark, root, scratch).collect()}
    assert first == second and len(first) == 10
    assert all(_content(spark, f"{scratch}/{t}") == before[t] for t in first)
    assert first["national_avg_age"] == first["avg_age_all_voters"] == 1
    assert first["results_bulletin"] == 1


def test_validation_partitions_the_input(spark, scratch):
    root = data_dir("odd")
    quarantine = jobs.validate_ballots(spark, root, scratch)
    accepted = jobs.accepted_ballots(spark, scratch)
    assert quarantine.count() + accepted.count() == read_ballots(spark, root).count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    sorted_ok = quarantine.where(F.col("reasons") != F.array_sort("reasons")).count()
    assert sorted_ok == 0
    # Accepted rows come back unchanged, in the stored layout.
    assert accepted.columns == read_ballots(spark, root).columns


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split_delivery(spark, root, scratch):
    """Two table folders with the same ballots: one with half of the feed, one with all of it."""
    feed = read_feed(spark, root)
    middle = feed.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    for name, part in [("early", feed.where(F.col("feed_offset") <= middle)), ("full", feed)]:
        part.write.parquet(f"{scratch}/{name}/ballot_feed.parquet")
        read_ballots(spark, root).write.parquet(f"{scratch}/{name}/ballots.parquet")
    return f"{scratch}/early", f"{scratch}/full"


def test_tally_is_updated_in_place(spark, scratch):
    early, full = _split_delivery(spark, data_dir("odd"), scratch)
    for root in (early, full, full):
        got = _rows(jobs.merge_feed_into_tally(spark, root, scratch))
        merged = feed_plans.current_documents(read_ballots(spark, root), read_feed(spark, root), strict=False)
        assert got == _rows(feed_plans.tally_documents(merged))


def test_store_is_updated_in_place(spark, scratch):
    early, full = _split_delivery(spark, data_dir("odd"), scratch)
    for root in (early, full, full):
        got = jobs.upsert_feed_corrections(spark, root, scratch)
        assert _rows(got) == _rows(feed_plans.current_documents(read_ballots(spark, root), read_feed(spark, root)))


def test_merge_leaves_other_parts_alone(spark, scratch):
    path = scratch + "/store"
    docs = ballots_from(spark, [(i, "Texas", "Democrat", "Yes", "Male", "1980-01-01") for i in range(200)])
    ballot_store.create_store(docs, path, parts=8)
    before = set(spark.read.parquet(path).inputFiles())
    ballot_store.merge_documents(docs.limit(1).withColumn("voting_time", F.lit("changed")), path)
    after = set(spark.read.parquet(path).inputFiles())
    assert len({f.split("part=")[1].split("/")[0] for f in before - after}) == 1
    assert ballot_store.read_store(spark, path).where("voting_time = 'changed'").count() == 1
    assert ballot_store.read_store(spark, path).count() == 200


def test_documents_are_shuffled_once(spark):
    docs = ballots_from(spark, [(i, "Texas", "Democrat", "Yes", "Male", "1980-01-01") for i in range(20)])
    newest = ballot_store.newest_documents(docs, 8, docs.limit(5))
    assert newest.count() == 20
    assert newest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_electoral_college_report_writes_all_outputs(spark, scratch):
    root = data_dir("sf0.01")
    totals = jobs.electoral_college_report(spark, root, scratch)
    assert sum(r.electors for r in totals.collect()) <= 538
    outbox = spark.read.parquet(scratch + "/notification_outbox")
    bulletin = spark.read.parquet(scratch + "/results_bulletin").first()
    assert outbox.count() == 14
    assert {r.body for r in outbox.collect()} == {bulletin.body}


def test_reports_match_their_reference_sql(spark, scratch):
    con = duck(data_dir("odd"))
    assert_same(jobs.voter_age_report(spark, data_dir("odd"), scratch), con, demographics.AVG_AGE_BY_STATE_PARTY_SQL)
    assert_same(jobs.gender_share_report(spark, data_dir("odd"), scratch), con, demographics.GENDER_SHARE_BY_STATE_SQL)
    assert_same(spark.read.parquet(scratch + "/national_avg_age"), con, demographics.NATIONAL_AVG_AGE_SQL)
    assert_same(spark.read.parquet(scratch + "/gender_percentages_total"), con, demographics.GENDER_SHARE_TOTAL_SQL)
