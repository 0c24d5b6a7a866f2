"""Certification, call times, the audit draw and the anonymous release against plain
Python over the collected ballots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ballotspark import jobs
from ballotspark.plans import certification, results
from ballotspark.plans import feed as feed_plans
from ballotspark.sources.tables import StoredTable, read_ballots, read_feed, read_table, table_path
from tests.conftest import data_dir
from tests.fixtures import ballots_from


def _valid(spark, root):
    return read_ballots(spark, root).where("vote.vote_valid = 'Yes'").selectExpr(
        "_id", "voter.address.state AS state", "vote.voting_choice.party AS party", "voting_time")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_call_times(spark, name):
    root = data_dir(name)
    electors = {r.state: r.electors for r in read_table(spark, root, "electors").collect()}
    from ballotspark.functions.dates import voting_timestamp
    rows = defaultdict(list)
    for r in _valid(spark, root).withColumn("ts", voting_timestamp("voting_time")).collect():
        if r.ts is not None and r.state in electors:
            rows[r.state].append((r.ts, r.party))
    want = {}
    for state, events in rows.items():
        by_time = defaultdict(list)
        for ts, party in events:
            by_time[ts].append(party)
        votes, want[state] = Counter(), (None, None, None, len(events))
        for ts in sorted(by_time):
            votes.update(by_time[ts])
            top = votes.most_common(2) + [(None, 0)]
            if top[0][1] - top[1][1] > len(events) - votes.total():
                want[state] = (ts, top[0][0], votes.total(), len(events))
                break
    got = {r.state: r for r in jobs.race_call_times(spark, root).collect()}
    assert {s: (r.decided_at, r.party, r.counted, r.ballots) for s, r in got.items()} == want
    for r in got.values():
        by_then = sum(electors[s] for s, w in want.items() if w[0] and r.decided_at and w[1] == r.party and w[0] <= r.decided_at)
        assert r.party_electors == (by_then if r.decided_at else None)


def test_audit_draw(spark):
    root = data_dir("odd")
    docs = {r._id: r for r in _valid(spark, root).where("state IS NOT NULL").collect()}
    votes = defaultdict(Counter)
    for r in docs.values():
        votes[r.state][r.party] += 1
    drawn = jobs.audit_ballot_draw(spark, root).collect()
    for state, parties in votes.items():
        n, top = parties.total(), sorted(parties.values(), reverse=True) + [0]
        lead = top[0] - top[1]
        size = n if lead == 0 else min(n, -(-48 * n // (10 * lead)))
        mine = [r for r in drawn if r.state == state]
        assert sorted(r.draw_number for r in mine) == list(range(1, size + 1))
        assert len({r._id for r in mine}) == size and all(docs[r._id].state == state for r in mine)
        assert {(r.sample_size, r.state_ballots) for r in mine} == {(size, n)}
    again = certification.audit_ballot_draw(read_ballots(spark, root).repartition(5)).collect()
    assert set(drawn) == set(again) != set(jobs.audit_ballot_draw(spark, root, seed=1).collect())


def test_release_pools_unsafe_groups(spark):
    def group(start, n, state, gender, parties, birth="1990-01-01"):
        return [(start + i, state, parties[i % len(parties)], "Yes", gender, birth) for i in range(n)]
    both = ["Democrat", "Republican"]
    rows = (group(0, 12, "Ohio", "Male", both) + group(100, 14, "Ohio", "Female", both)
            + group(200, 3, "Ohio", None, both)                                      # joined by the smallest safe group
            + group(300, 12, "Iowa", "Male", ["Democrat"]) + group(400, 5, "Iowa", "Female", ["Republican"])   # safe together
            + group(500, 9, "Utah", "Male", both))                                   # withheld
    got = {tuple(r) for r in certification.anonymous_vote_release(ballots_from(spark, rows + rows[:5])).collect()}
    assert got == {("Ohio", "other", "other", "Democrat", 8), ("Ohio", "other", "other", "Republican", 7),
                   ("Ohio", "Female", "30-44", "Democrat", 7), ("Ohio", "Female", "30-44", "Republican", 7),
                   ("Iowa", "other", "other", "Democrat", 12), ("Iowa", "other", "other", "Republican", 5)}


def test_certified_and_rejected_are_all_documents(spark, scratch):
    root = data_dir("odd")
    certified = jobs.certified_results(spark, root, scratch).collect()
    docs = feed_plans.current_documents(read_ballots(spark, root), read_feed(spark, root)).collect()
    names = {}
    for r in read_table(spark, root, "state_codes").collect():
        names[r.state.lower()] = names[r.state_code.lower()] = r.state
    reasons, seen, votes = {}, set(), defaultdict(Counter)
    for d in sorted(docs, key=lambda d: d._id):
        state, party = names.get((d.state or "").strip().lower()), (d.party or "").strip().capitalize()
        reason = ("not_valid" if d.vote_valid != "Yes" else "bad_state" if state is None
                  else "missing_party" if not party else "repeat_voter" if d.voter_id in seen else None)
        if reason:
            reasons[d._id] = reason
            continue
        if d.voter_id is not None:
            seen.add(d.voter_id)
        votes[state][party] += 1
    assert dict(map(tuple, spark.read.parquet(scratch + "/rejected_documents").collect())) == reasons
    electors = {r.state: r.electors for r in read_table(spark, root, "electors").collect()}
    nation = sum((votes[s] for s in electors if s in votes), Counter())
    leader = min(nation, key=lambda p: (-nation[p], p))
    want = set()
    for s in electors:
        if s in votes:
            top = max(votes[s].values())
            leaders = [p for p, v in votes[s].items() if v == top]
            want.add((s, leaders[0] if len(leaders) == 1 else leader, top, votes[s].total(), len(leaders) > 1, electors[s]))
    assert {tuple(r) for r in certified} == want


def test_results_update_from_the_stored_table(spark, scratch):
    root = data_dir("odd")
    table = StoredTable(scratch + "/election_results", "json")
    old = {r.state: r for r in jobs.publish_results(spark, StoredTable(table_path(root, "ballots")), table).collect()}
    report = jobs.results_update_report(spark, root, table).collect()
    assert {r.state: (r.old_party, r.old_votes) for r in report if r.old_votes} == {
        s: (r.party, r.votes) for s, r in old.items()}
    again = jobs.results_update_report(spark, root, table).collect()
    assert not any(r.changed for r in again)
    assert all(r[1:4] == r[4:7] for r in again)


def test_elector_job_reads_stored_results_only(spark, scratch):
    root = data_dir("sf0.001")
    stored = StoredTable(scratch + "/election_results", "orc")
    stored.overwrite(results.state_winners(read_ballots(spark, root)))
    got = jobs.publish_elector_totals(spark, stored, StoredTable(table_path(root, "electors")),
                                      StoredTable(scratch + "/totals", "json", {"compression": "gzip"}))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, jobs.electoral_totals(spark, root).collect()))
