"""Storage round trips, result-table overwrites and the ballot generator."""

from __future__ import annotations

from pyspark.sql import functions as F

from ballotspark.operators.flatten import flatten_all, nest_ballots
from ballotspark.plans import generate, results, storage
from ballotspark.sources.lookups import electors_table
from ballotspark.sources.sinks import append_table
from tests.fixtures import ballots_from, edge_ballots


def _multiset(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_overwrite_twice_keeps_one_copy(spark, scratch):
    winners = results.state_winners(edge_ballots(spark))
    back = storage.overwrite_result_table(winners, scratch + "/election_results", times=3)
    assert _multiset(back) == _multiset(winners)


def test_append_twice_doubles(spark, scratch):
    docs = edge_ballots(spark)
    append_table(docs, scratch + "/store")
    back = append_table(docs, scratch + "/store")
    assert back.count() == 2 * docs.count()


def test_json_export_round_trip(spark, scratch):
    # Made-up voters with accents, quotes, backslashes, newlines and a long note.
    rows = [dict(doc_id=1, state="Texas", party="Democrat", valid="Yes", gender="Female",
                 birth="1980-01-01", location='Zoë "Q" \\ Hall\n' + "n" * 5000),
            dict(doc_id=2, state=None, party=None, valid=None, gender=None, birth=None)]
    ballots = ballots_from(spark, rows)
    back = storage.export_ballots_json(ballots, scratch + "/json")
    assert _multiset(back) == _multiset(flatten_all(ballots))
    lines = [line for p in __import__("glob").glob(scratch + "/json/*.json")
             for line in open(p, encoding="utf-8")]
    assert len(lines) == 2


def test_nest_then_flatten_is_identity(spark):
    flat = flatten_all(edge_ballots(spark))
    assert _multiset(flatten_all(nest_ballots(flat))) == _multiset(flat)


def test_generator_is_repeatable_and_distinct(spark):
    states = electors_table(spark)
    a = generate.generate_ballots(states, per_state=60, seed=9)
    b = generate.generate_ballots(states.repartition(5), per_state=60, seed=9)
    assert a.count() == 51 * 60
    assert _multiset(a) == _multiset(b)
    assert a.select("voter_id").distinct().count() == 51 * 60
    nxt = generate.generate_ballots(states, per_state=60, seed=9, id_offset=51 * 60)
    assert a.join(nxt, "voter_id").count() == 0
    ages = a.select(F.floor(F.months_between(F.lit("2023-06-06").cast("date"),
                                             F.col("birth_date").cast("date")) / 12).alias("age"))
    lo, hi = ages.agg(F.min("age"), F.max("age")).first()
    assert lo >= 18 and hi <= 90
    assert a.where(F.col("voting_time").rlike(
        r"^2023-06-06 \d{2}:\d{2}:\d{2}\.\d{6}$")).count() == a.count()
    assert {r.party for r in a.select("party").distinct().collect()} == {"Republican", "Democrat"}


def test_weighted_generator_follows_odds(spark):
    states = spark.createDataFrame([("Utah",), ("Ohio",)], "state string")
    odds = spark.createDataFrame([("Utah", 0.8, 0.2)], "state string, p_republican double, p_democrat double")
    g = generate.generate_ballots(states, per_state=4000, seed=3, odds=odds)
    frac = {r.state: r.f for r in g.groupBy("state").agg(
        F.avg((F.col("party") == "Republican").cast("double")).alias("f")).collect()}
    assert abs(frac["Utah"] - 0.8) < 0.03 and abs(frac["Ohio"] - 0.5) < 0.03




def test_json_inference_finds_every_leaf(spark, scratch):
    from ballotspark.sources.tables import scan_documents
    from tests.fixtures import ballot
    from ballotspark.schema import BALLOT_SCHEMA
    # One fully filled made-up ballot, so every leaf appears in the JSON.
    full = spark.createDataFrame([ballot(1, "Ohio", "Democrat", "Yes", "Male", "1980-01-01")], BALLOT_SCHEMA)
    storage.export_ballots_json(full, scratch + "/json")
    inferred = scan_documents(spark, scratch + "/json", fmt="json", schema=None)

    def leaves(schema, prefix=""):
        out = []
        for f in schema.fields:
            name = prefix + f.name
            out += leaves(f.dataType, name + ".") if hasattr(f.dataType, "fields") else [name]
        return out
    assert sorted(leaves(inferred.schema)) == sorted(leaves(BALLOT_SCHEMA))
    assert len(leaves(BALLOT_SCHEMA)) == 17
