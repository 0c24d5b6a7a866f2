"""The stored ballot history, updated in steps."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ballotspark import jobs
from ballotspark.plans import feed as feed_plans
from ballotspark.plans import history
from ballotspark.schema import FLAT_FIELDS
from ballotspark.sources.tables import read_ballots, read_feed
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stepwise(request, spark):
    """A history that got the feed in three steps, the second of them twice."""
    import tempfile
    root = data_dir(request.param)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    feed = read_feed(spark, root)
    a, b = (feed.approxQuantile("feed_offset", [0.3, 0.6], 0))
    offset = F.col("feed_offset")
    for i, part in enumerate([offset <= a, (offset > a) & (offset <= b), (offset > a) & (offset <= b), offset > b]):
        history.update_history(spark, path, feed.where(part), read_ballots(spark, root) if i == 0 else None, parts=4)
    return root, path


def test_steps_give_the_same_history(spark, stepwise):
    root, path = stepwise
    assert_same(history.read_history(spark, path), duck(root), history.BALLOT_HISTORY_SQL)


def test_store_at_any_time(spark, stepwise):
    root, path = stepwise
    versions = history.read_history(spark, path)
    now = history.ballots_as_of(versions, datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert_same(now, duck(root), feed_plans.UPSERT_FEED_CORRECTIONS_SQL)
    before = history.ballots_as_of(versions, datetime(2000, 1, 1, tzinfo=timezone.utc))
    assert rows(before.collect()) == rows(jobs.dedup_ballots(spark, root).select(*FLAT_FIELDS).collect())


def test_closed_versions_are_not_rewritten(spark, stepwise):
    _, path = stepwise
    files = {f for f in spark.read.parquet(path).inputFiles() if "closed_in=1" in f}
    history.update_history(spark, path, read_feed(spark, stepwise[0]))
    assert files and files == {f for f in spark.read.parquet(path).inputFiles() if "closed_in=1" in f}


def test_history_needs_a_start(spark, scratch):
    with pytest.raises(ValueError):
        history.update_history(spark, scratch + "/none", read_feed(spark, data_dir("sf0.001")))


def test_versions_are_shuffled_once(spark):
    root = data_dir("sf0.001")
    versions = history.extend_history(history.first_versions(read_ballots(spark, root)), history.version_records(read_feed(spark, root)), 8)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
