"""Comparing ballot stores by their hash trees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotspark import jobs
from ballotspark.plans import ballot_store, store_comparison
from ballotspark.schema import BALLOT_SCHEMA
from ballotspark.sources.tables import read_ballots
from tests.conftest import data_dir
from tests.fixtures import ballots_from
from tests.oracle import assert_same, duck, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_the_merged_store(spark, scratch, folder):
    root = data_dir(folder)
    jobs.upsert_feed_corrections(spark, root, scratch)
    first, second = read_ballots(spark, root), ballot_store.read_parts(spark, scratch + "/ballot_store")
    got = jobs.compare_ballot_stores(first, second, scratch)
    assert_same(got, duck(root), store_comparison.COMPARE_BALLOT_STORES_SQL)
    swapped = jobs.compare_ballot_stores(second, first, scratch + "/swapped")
    names = {"only_first": "only_second", "only_second": "only_first", "changed": "changed"}
    assert rows((r._id, names[r.difference], r.fields) for r in swapped.collect()) == rows(got.collect())
    # The same ballots in another format and order.
    first.orderBy(F.rand(3)).write.json(scratch + "/json")
    assert jobs.compare_ballot_stores(first, spark.read.schema(BALLOT_SCHEMA).json(scratch + "/json"), scratch + "/same").count() == 0


def _doc(i, party="Green", location="Hall"):
    return {"doc_id": i, "state": "Ohio", "party": party, "valid": "Yes", "gender": None, "birth": None, "location": location}


def test_only_changed_parts_are_read_again(spark, scratch):
    store, summary = scratch + "/store", scratch + "/summary"
    ballot_store.create_store(ballots_from(spark, [_doc(i) for i in range(300)]), store)
    assert len(store_comparison.summarise_store(ballot_store.read_parts(spark, store), summary)) == 32
    assert store_comparison.summarise_store(ballot_store.read_parts(spark, store), summary) == []
    store_comparison.summarise_store(ballot_store.read_parts(spark, store), scratch + "/before")
    ballot_store.merge_documents(ballots_from(spark, [_doc(7, "Independent", None)]), store)
    part = ballot_store.read_parts(spark, store).where(F.col("_id") == f"{7:024x}").first().part
    assert store_comparison.summarise_store(ballot_store.read_parts(spark, store), summary) == [part]
    assert len(store_comparison.differing_leaves(spark, scratch + "/before", summary)) == 1
    (row,) = store_comparison.compare_summaries(spark, scratch + "/before", summary).collect()
    assert tuple(row) == (f"{7:024x}", "changed", ["vote.voting_choice.party", "vote.voting_location"])


def test_empty_store(spark, scratch):
    full = ballots_from(spark, [_doc(1), _doc(2)])
    for name, docs in (("full", full), ("none", full.limit(0))):
        docs.write.parquet(f"{scratch}/{name}")
    a, b = (spark.read.schema(BALLOT_SCHEMA).parquet(f"{scratch}/{name}") for name in ("full", "none"))
    assert {r.difference for r in jobs.compare_ballot_stores(a, b, scratch + "/s").collect()} == {"only_first"}


def test_copies_count_once_and_hashes_have_columns_of_their_own(spark, scratch):
    docs = ballots_from(spark, [_doc(i) for i in range(20)])
    for name, rows in (("once", docs), ("twice", docs.union(docs))):
        rows.write.parquet(f"{scratch}/{name}")
        store_comparison.summarise_store(spark.read.schema(BALLOT_SCHEMA).parquet(f"{scratch}/{name}"), f"{scratch}/of-{name}")
    assert store_comparison.differing_leaves(spark, f"{scratch}/of-once", f"{scratch}/of-twice") == []
    assert set(store_comparison.HASHES) < set(spark.read.parquet(f"{scratch}/of-once/documents").columns)
