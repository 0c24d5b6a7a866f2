"""Queries without SQL checked against brute-force Python over small inputs."""

from __future__ import annotations

import json
import random
from collections import Counter

from ballotspark.plans import demographics, estimates, feed, timeline
from tests.fixtures import ballots_from


def _leader(counts: Counter):
    parties = sorted(counts, key=lambda p: (-counts[p], p is None, p or ""))
    return parties[0]


def _lead_changes_by_hand(rows):
    by_state = {}
    for doc, state, party, valid, t in rows:
        if valid == "Yes" and state is not None:
            by_state.setdefault(state, []).append((t, doc, party))
    out = {}
    for state, events in by_state.items():
        counts, changes, prev = Counter(), 0, None
        for i, (_, _, party) in enumerate(sorted(events)):
            counts[party] += 1
            lead = _leader(counts)
            if i > 0 and lead != prev:
                changes += 1
            prev = lead
        out[state] = (len(events), changes, prev)
    return out


def test_lead_changes_matches_replay(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        state = rnd.choice(["A", "B", "C"])
        party = rnd.choice(["Democrat", "Republican", "Green", None])
        valid = rnd.choice(["Yes", "Yes", "Yes", "No"])
        t = f"2023-06-0{rnd.randint(1, 6)} {rnd.randint(7, 19):02d}:{rnd.randint(0, 59):02d}:{rnd.randint(0, 5):02d}"
        rows.append((i, state, party, valid, t))
    ballots = ballots_from(spark, [dict(doc_id=i, state=s, party=p, valid=v, gender="Male",
                                        birth="1980-01-01", voting_time=t) for i, s, p, v, t in rows])
    want = _lead_changes_by_hand([(f"{i:024x}", s, p, v, t) for i, s, p, v, t in rows])
    for chunk in (1_000_000, 7):  # one chunk per state, and many small chunks
        got = {r.state: (r.ballots, r.lead_changes, r.final_leader)
               for r in timeline.lead_changes(ballots, rows_per_chunk=chunk).collect()}
        assert got == want


def test_approx_age_quantiles_rank_error(spark):
    rnd = random.Random(5)
    rows = [dict(doc_id=i, state=rnd.choice(["A", "B"]), party="Democrat", valid="Yes",
                 gender="Male", birth=f"{rnd.randint(1930, 2004)}-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)}")
            for i in range(2000)]
    ballots = ballots_from(spark, rows)
    ages = {}
    for r in demographics.voter_ages(ballots).join(
            ballots.selectExpr("_id", "voter.address.state AS state"), "_id").collect():
        ages.setdefault(r.state, []).append(r.age)
    for r in demographics.approx_age_quantiles(ballots).collect():
        a = ages[r.state]
        assert r.n == len(a)
        for p, q in ((0.5, r.median_age), (0.9, r.p90_age)):
            assert q in a
            assert sum(x < q for x in a) <= (p + 0.01) * len(a)
            assert sum(x <= q for x in a) >= (p - 0.01) * len(a)


def test_exact_quartiles_by_hand(spark):
    rows = [dict(doc_id=i, state="A", party="D", valid="No", gender="Male",
                 birth=f"{2023 - 20 - i}-01-01") for i in range(10)]
    r = demographics.age_quartiles_by_state(ballots_from(spark, rows)).first()
    ages = sorted(20 + i for i in range(10))
    assert (r.n, r.min_age, r.q1, r.median, r.q3, r.max_age) == (10, ages[0], ages[2], ages[4], ages[7], ages[9])


def test_approx_distinct_voters(spark):
    rows = [dict(doc_id=i, state="A", party="D", valid="Yes", gender="Male", birth="1980-01-01",
                 voter_id=str(i % 700)) for i in range(3000)]
    rows.append(dict(doc_id=5000, state="B", party="D", valid="Yes", gender="Male",
                     birth="1980-01-01", voter_id=None))
    got = {r.state: (r.ballots, r.distinct_voters)
           for r in estimates.approx_distinct_voters(ballots_from(spark, rows)).collect()}
    assert got["B"] == (1, 0)
    assert got["A"][0] == 3000 and abs(got["A"][1] - 700) <= 35


def test_sample_is_repeatable_and_about_one_percent(spark):
    rows = [dict(doc_id=i, state="A", party="Democrat" if i % 3 else "Republican", valid="Yes",
                 gender="Male", birth="1980-01-01") for i in range(20000)]
    ballots = ballots_from(spark, rows)
    a = estimates.sampled_state_shares(ballots, seed=1).first()
    b = estimates.sampled_state_shares(ballots.repartition(7), seed=1).first()
    assert tuple(a) == tuple(b)
    assert 120 <= a.sampled <= 280
    assert abs(a.dem_share - 2 / 3) <= 3 * a.std_error + 0.5 / a.sampled


def _p_dem_win_exact(n, d, r):
    from math import comb
    pd_, pr = d / n, r / n
    total = 0.0
    for x in range(n + 1):
        px = comb(n, x) * pd_ ** x * (1 - pd_) ** (n - x)
        rest = n - x
        q = pr / (1 - pd_) if pd_ < 1 else 0.0
        total += px * sum(comb(rest, y) * q ** y * (1 - q) ** (rest - y) for y in range(min(x, rest + 1)))
    return total


def test_bootstrap_within_tolerance(spark):
    from ballotspark.sources.lookups import electors_table
    rows = []
    for i in range(60):
        rows.append(dict(doc_id=i, state="Ohio", party=["Democrat", "Republican", "Green"][i % 3 if i < 57 else 0],
                         valid="Yes", gender="Male", birth="1980-01-01"))
    got = estimates.win_probability_bootstrap(ballots_from(spark, rows), electors_table(spark)).first()
    d = sum(1 for i in range(60) if (i % 3 if i < 57 else 0) == 0)
    r = sum(1 for i in range(57) if i % 3 == 1)
    assert (got.n, got.dem_fraction, got.rep_fraction) == (60, d / 60, r / 60)
    assert abs(got.p_dem_win - _p_dem_win_exact(60, d, r)) <= 0.05


def test_payload_profile_by_hand(spark):
    # Made-up feed payloads: valid, nested, numeric year, array, invalid, NULL.
    payloads = ['{"_id": "a", "vote": {"election": {"year": 2023}}}',
                '{"_id": null, "vote": {"election": {"year": "2023"}, "tags": [{"k": 1}]}}',
                '{"_id": "c", "vote": null, "ok": true}', '[1, 2]', '{"_id": "d"', None, '{"x": NaN}']
    feed_df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)],
                                    "feed_offset long, payload string")
    got = {r.path: tuple(r)[1:] for r in feed.feed_payload_profile(feed_df).collect()}
    assert got["_id"] == (3, 1, 2, 0, 0, 0, 0)
    assert got["vote"] == (3, 1, 0, 0, 0, 2, 0)
    assert got["vote.election.year"] == (2, 0, 1, 1, 0, 0, 0)
    assert got["vote.tags"] == (1, 0, 0, 0, 0, 0, 1)
    assert got["ok"] == (1, 0, 0, 0, 1, 0, 0)
    assert "vote.tags.k" not in got and len(got) == 6
    assert json.loads(payloads[0])


def test_vote_choice_model_beats_state_baseline(spark):
    from pyspark.sql import functions as F
    from tests.conftest import data_dir
    from ballotspark.sources.tables import read_ballots
    ballots = read_ballots(spark, data_dir("sf0.01"))
    scores = estimates.vote_choice_model(ballots)
    frame = estimates.model_frame(ballots)
    assert scores.count() == frame.count() == scores.select("_id").distinct().count()
    train = frame.where(~F.col("holdout"))
    rate = train.groupBy("state_f").agg(F.avg("label").alias("b"))
    held = frame.where("holdout").join(scores, "_id").join(rate, "state_f", "left")
    eps = 1e-12

    def loss(c):
        q = F.least(F.greatest(F.col(c), F.lit(eps)), F.lit(1 - eps))
        return F.avg(-(F.col("label") * F.log(q) + (1 - F.col("label")) * F.log(1 - q)))
    row = held.where(F.col("b").isNotNull()).agg(loss("p_democrat").alias("m"), loss("b").alias("b")).first()
    assert row.m <= row.b + 1e-12
    assert scores.where((F.col("p_democrat") < 0) | (F.col("p_democrat") > 1)).count() == 0


def test_lead_changes_with_a_heavily_copied_document(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(300):
        party = rnd.choice(["Democrat", "Republican", None])
        t = f"2023-06-06 {rnd.randint(7, 19):02d}:{rnd.randint(0, 59):02d}:00"
        rows.append((i, "A", party, "Yes", t))
    # One made-up document stored 400 times: copies share id, time and party.
    rows += [(1000, "A", "Green", "Yes", "2023-06-06 12:00:00")] * 400
    ballots = ballots_from(spark, [dict(doc_id=i, state=s, party=p, valid=v, gender="Male",
                                        birth="1980-01-01", voting_time=t) for i, s, p, v, t in rows])
    want = _lead_changes_by_hand([(f"{i:024x}", s, p, v, t) for i, s, p, v, t in rows])
    for chunk in (1_000_000, 25):
        got = {r.state: (r.ballots, r.lead_changes, r.final_leader)
               for r in timeline.lead_changes(ballots, rows_per_chunk=chunk).collect()}
        assert got == want
