"""Batch analysis of the tabulator feed and merging it into the ballot store.

The feed carries corrections (same ``_id`` as a stored ballot, later offset),
new ballots, re-deliveries and unparsable payloads.  The current version of a
document is its parsed feed record with the highest offset, else the stored
document.  Merges are one aggregation keyed by ``_id`` over the union of the
store and the feed, so no join has to fit a hot document on one side.
"""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.functions.ballot import is_valid
from ballotspark.functions.dates import utc_micros
from ballotspark.operators.feed import (
    is_json_object, latest_versions, object_records, parsed_records, parse_payload,
)
from ballotspark.operators.flatten import flatten_all
from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.schema import FLAT_FIELDS, PARTY, STATE, VALIDITY

FLAT = list(FLAT_FIELDS)
LATE_SECONDS = 3600


def _delay_seconds() -> F.Column:
    return (F.unix_micros(F.col("received_at")) - utc_micros(F.col("voting_time"))) / F.lit(1e6)


def late_feed_records(feed: DataFrame, threshold: int = LATE_SECONDS) -> DataFrame:
    """Per state: parsed records, those received more than ``threshold``
    seconds after the vote, and the worst delay."""
    recs = object_records(feed).withColumn("delay", _delay_seconds())
    return recs.groupBy("state").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("delay") > threshold, 1)).alias("late_records"),
        F.max("delay").alias("max_delay_seconds"))


def feed_source_health(feed: DataFrame, threshold: int = LATE_SECONDS) -> DataFrame:
    """Per sending tabulator: records, unusable, re-delivered and late ones,
    first and last arrival."""
    usable = is_json_object("payload")
    parsed = (feed.withColumn("usable", usable)
              .withColumn("delay", F.when(F.col("usable"), (
                  F.unix_micros(F.col("received_at"))
                  - utc_micros(parse_payload("payload")["voting_time"])) / F.lit(1e6))))
    totals = parsed.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("usable"), 1)).alias("unusable"),
        F.count("payload").alias("payloads"),
        F.count(F.when(F.col("delay") > threshold, 1)).alias("late"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    # Every delivery that isn't its payload's first is a re-delivery.
    first = (feed.where(F.col("payload").isNotNull()).groupBy("payload")
             .agg(F.min_by(F.struct("source_system"), F.col("feed_offset")).alias("first"))
             .groupBy(F.col("first.source_system").alias("first_source")).agg(F.count(F.lit(1)).alias("firsts")))
    return (totals.join(first, F.col("source_system").eqNullSafe(F.col("first_source")), "left")
            .select("source_system", "records", "unusable",
                    (F.col("payloads") - F.coalesce("firsts", F.lit(0))).alias("redelivered"),
                    "late", "first_received", "last_received"))


def stored_documents(ballots: DataFrame) -> DataFrame:
    """One flat row per stored document id."""
    return flatten_all(ballots).dropDuplicates(["_id"])


def current_documents(ballots: DataFrame, feed: DataFrame, strict: bool = True) -> DataFrame:
    """The merged store: per ``_id`` the latest parsed feed record, else the
    stored document; one flat row per id.  ``strict`` parses feed records as
    ingest does; otherwise any JSON-object payload counts."""
    stored = flatten_all(ballots).select(*FLAT, F.lit(-1).cast("long").alias("_v"))
    records = parsed_records(feed) if strict else object_records(feed)
    fed = records.where(F.col("_id").isNotNull()).select(
        *FLAT, F.col("feed_offset").alias("_v"))
    both = stored.unionByName(fed)
    rest = [c for c in FLAT if c != "_id"]
    merged = both.groupBy("_id").agg(F.max_by(F.struct(*rest), F.col("_v")).alias("r"))
    return merged.select("_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def feed_correction_audit(ballots: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored ballots whose validity or party the latest feed record changed."""
    latest = latest_versions(object_records(feed)).select(
        "_id", "feed_offset", F.col("vote_valid").alias("new_valid"),
        F.col("party").alias("new_party"))
    stored = stored_documents(ballots).select(
        "_id", F.col("vote_valid").alias("stored_valid"), F.col("party").alias("stored_party"))
    joined = stored.join(latest, "_id")
    changed = (~F.col("stored_valid").eqNullSafe(F.col("new_valid"))
               | ~F.col("stored_party").eqNullSafe(F.col("new_party")))
    return joined.where(changed).select("_id", "feed_offset", "stored_valid", "new_valid",
                                        "stored_party", "new_party")


def tally_documents(docs: DataFrame) -> DataFrame:
    """Valid flat documents counted per (state, party)."""
    return (docs.where(is_valid(F.col("vote_valid")))
            .groupBy("state", "party").agg(F.count(F.lit(1)).alias("votes")))


def tally_changes(ballots: DataFrame, feed: DataFrame, through: int = -1) -> DataFrame:
    """What the feed records after offset ``through`` change in the valid-vote tally.

    For each document they touch, its latest version counts 1 and the version it
    replaces -1: the latest earlier feed record, else the stored ballot.
    """
    version = F.struct("state", "party", "vote_valid")
    touched = (object_records(feed).where(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.max("feed_offset").alias("newest"),
        F.max_by(version, F.col("feed_offset")).alias("new"),
        F.max_by(version, F.when(F.col("feed_offset") <= through, F.col("feed_offset"))).alias("old"))
        .where(F.col("newest") > through))
    fed = touched.select(F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("doc")),
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("doc")))).alias("c")).select("c.sign", "c.doc.*")
    # Only the stored ballots that the feed touches are looked up, then freed of copies.
    ids = bounded_broadcast(touched.where(F.col("old").isNull()).select("_id"))
    stored = (ballots.select("_id", F.col(STATE).alias("state"), F.col(PARTY).alias("party"),
                             F.col(VALIDITY).alias("vote_valid"))
              .join(ids, "_id", "left_semi").dropDuplicates(["_id"]))
    both = fed.unionByName(stored.select(F.lit(-1).alias("sign"), "state", "party", "vote_valid"))
    return (both.where(is_valid("vote_valid")).groupBy("state", "party")
            .agg(F.sum("sign").alias("votes")))


def apply_tally_changes(tally: DataFrame, changes: DataFrame) -> DataFrame:
    """Add changes to a (state, party, votes) tally.  Pairs that fall to 0 votes stay."""
    return tally.unionByName(changes).groupBy("state", "party").agg(F.sum("votes").alias("votes"))


_KINDS = ("null", "string", "number", "boolean", "object", "array")


def _reject_constant(name: str):
    raise ValueError(name)


_KIND_OF = {type(None): "null", bool: "boolean", int: "number", str: "string", dict: "object", list: "array"}


def _paths(doc: dict) -> dict[str, str]:
    """Every key path of a JSON object and its value's kind.  Half of a surrogate pair, which
    JSON may hold in a key but text can't, reads as a question mark."""
    found, todo = {}, [("", doc)]
    while todo:
        prefix, obj = todo.pop()
        for key, value in obj.items():
            path = prefix + key.encode("utf-8", "replace").decode()
            found[path] = _KIND_OF[type(value)]
            if isinstance(value, dict):
                todo.append((path + ".", value))
    return found


def _payload_paths(batches):
    """Per Arrow batch, how many valid JSON-object payloads hold each (path, kind)."""
    for pdf in batches:
        counts: Counter = Counter()
        for text in pdf["payload"].dropna():
            try:
                # A number's digits don't matter, and some have too many to convert.
                doc = json.loads(text, parse_constant=_reject_constant, parse_int=len, parse_float=len)
            except (ValueError, RecursionError):
                continue
            if isinstance(doc, dict):
                counts.update(_paths(doc).items())
        yield pd.DataFrame([(path, kind, k) for (path, kind), k in counts.items()],
                           columns=["path", "kind", "k"])


def feed_payload_profile(feed: DataFrame) -> DataFrame:
    """Every key path of the payload objects and how often each JSON kind
    occurs there.  Payloads are walked in Arrow batches, which send back counts rather than
    keys; Spark adds the counts up.  Payloads nested thousands of levels deep are skipped."""
    pairs = feed.select("payload").mapInPandas(_payload_paths, "path string, kind string, k long")
    return pairs.groupBy("path").agg(
        F.sum("k").alias("present"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("k"))), F.lit(0)).alias(f"kind_{k}") for k in _KINDS])


# Reference SQL (DuckDB).  A payload parses when it is a JSON object whose
# record-valued keys hold objects or NULL.
_J = "payload->>'$.{}'"
PARSED_FEED_SQL = "parsed AS (SELECT feed_offset, received_at, source_system, " + ", ".join(
    f"{_J.format(p)} AS {n}" for n, p in FLAT_FIELDS.items()) + """
  FROM ballot_feed WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
   AND coalesce(json_type(payload, '$.voter') IN ('OBJECT', 'NULL'), true)
   AND coalesce(json_type(payload, '$.vote') IN ('OBJECT', 'NULL'), true)
   AND coalesce(json_type(payload, '$.voter.address') IN ('OBJECT', 'NULL'), true)
   AND coalesce(json_type(payload, '$.vote.election') IN ('OBJECT', 'NULL'), true)
   AND coalesce(json_type(payload, '$.vote.voting_choice') IN ('OBJECT', 'NULL'), true))"""
OBJECT_FEED_SQL = "parsed AS (SELECT feed_offset, received_at, source_system, " + ", ".join(
    f"{_J.format(p)} AS {n}" for n, p in FLAT_FIELDS.items()) + """
  FROM (SELECT * FROM ballot_feed WHERE payload IS NOT NULL AND json_valid(payload))
  WHERE json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT')"""
LATEST_FEED_SQL = """latest AS (SELECT * FROM parsed WHERE _id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY feed_offset DESC) = 1)"""
_VT_UTC = """epoch_us(CASE WHEN regexp_full_match(voting_time,
  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  THEN try_strptime(replace(voting_time, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END)"""
_FLAT_NAMES = ", ".join(FLAT_FIELDS)
STORED_SQL = "stored AS (SELECT DISTINCT ON (_id) " + ", ".join(
    f"{p.replace('election.type', 'election.\"type\"').replace('election.year', 'election.\"year\"')} AS {n}"
    for n, p in FLAT_FIELDS.items()) + " FROM ballots)"

LATE_FEED_RECORDS_SQL = "WITH " + OBJECT_FEED_SQL + """
SELECT state, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE (epoch_us(received_at) - """ + _VT_UTC + """) / 1e6 > 3600)::BIGINT AS late_records,
  max((epoch_us(received_at) - """ + _VT_UTC + """) / 1e6)::DOUBLE AS max_delay_seconds
FROM parsed GROUP BY ALL"""

FEED_SOURCE_HEALTH_SQL = "WITH " + OBJECT_FEED_SQL + """,
f AS (SELECT payload, min(feed_offset) AS first_offset FROM ballot_feed WHERE payload IS NOT NULL GROUP BY ALL)
SELECT b.source_system, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE p.feed_offset IS NULL)::BIGINT AS unusable,
  count(*) FILTER (WHERE b.feed_offset > f.first_offset)::BIGINT AS redelivered,
  count(*) FILTER (WHERE (epoch_us(p.received_at) - """ + _VT_UTC.replace("voting_time", "p.voting_time") + """) / 1e6 > 3600)::BIGINT AS late,
  min(b.received_at) AS first_received, max(b.received_at) AS last_received
FROM ballot_feed b LEFT JOIN parsed p ON b.feed_offset = p.feed_offset
LEFT JOIN f ON b.payload = f.payload GROUP BY ALL"""

UPSERT_FEED_CORRECTIONS_SQL = ("WITH " + PARSED_FEED_SQL + ", " + LATEST_FEED_SQL + ", " + STORED_SQL
    + " SELECT " + _FLAT_NAMES + " FROM latest UNION ALL SELECT " + _FLAT_NAMES
    + " FROM stored WHERE _id NOT IN (SELECT _id FROM latest)")

FEED_CORRECTION_AUDIT_SQL = ("WITH " + OBJECT_FEED_SQL + ", " + LATEST_FEED_SQL + ", " + STORED_SQL + """
SELECT s._id, l.feed_offset, s.vote_valid AS stored_valid, l.vote_valid AS new_valid,
       s.party AS stored_party, l.party AS new_party
FROM stored s JOIN latest l USING (_id)
WHERE s.vote_valid IS DISTINCT FROM l.vote_valid OR s.party IS DISTINCT FROM l.party""")

MERGE_FEED_INTO_TALLY_SQL = ("WITH " + OBJECT_FEED_SQL + ", " + LATEST_FEED_SQL + ", " + STORED_SQL + """,
cur AS (SELECT state, party, vote_valid FROM latest
        UNION ALL SELECT state, party, vote_valid FROM stored WHERE _id NOT IN (SELECT _id FROM latest))
SELECT state, party, count(*)::BIGINT AS votes FROM cur WHERE vote_valid = 'Yes' GROUP BY ALL""")

STREAMING_STATE_TALLY_SQL = ("WITH " + OBJECT_FEED_SQL + ", " + LATEST_FEED_SQL + """
SELECT state, party, count(*)::BIGINT AS votes FROM latest WHERE vote_valid = 'Yes' GROUP BY ALL""")

STREAMING_STATE_WINNERS_SQL = ("WITH " + OBJECT_FEED_SQL + ", " + LATEST_FEED_SQL + """,
t AS (SELECT state, party, count(*) AS votes FROM latest WHERE vote_valid = 'Yes' AND state IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(votes) OVER (PARTITION BY state) AS total_votes,
             row_number() OVER (PARTITION BY state ORDER BY votes DESC, party ASC NULLS LAST) AS rn FROM t)
SELECT state, party, votes::BIGINT AS votes, total_votes::BIGINT AS total_votes,
       votes::DOUBLE / total_votes * 100 AS percentage FROM r WHERE rn = 1""")

STREAMING_HOURLY_COUNTS_SQL = ("WITH " + OBJECT_FEED_SQL + ", " + LATEST_FEED_SQL + """,
h AS (SELECT state, vote_valid, date_trunc('hour', CASE WHEN regexp_full_match(voting_time,
  '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  THEN try_strptime(replace(voting_time, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END) AS hour
  FROM latest)
SELECT state, hour, count(*)::BIGINT AS ballots, count(*) FILTER (WHERE vote_valid = 'Yes')::BIGINT AS valid
FROM h WHERE hour IS NOT NULL GROUP BY ALL""")

STREAMING_DEDUP_FEED_SQL = """
SELECT arg_min(feed_offset, feed_offset) AS feed_offset, arg_min(received_at, feed_offset) AS received_at,
       arg_min(source_system, feed_offset) AS source_system, count(*)::BIGINT AS copies
FROM ballot_feed WHERE payload IS NOT NULL GROUP BY payload"""

INGEST_BALLOT_FEED_SQL = "WITH " + PARSED_FEED_SQL + " SELECT * FROM parsed"

TABULATOR_OUTAGES_SQL = """
WITH m AS (SELECT *, coalesce(received_at > lag(received_at) OVER w + INTERVAL 1 HOUR, true) AS fresh
           FROM ballot_feed WINDOW w AS (PARTITION BY source_system ORDER BY received_at)),
n AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY source_system ORDER BY received_at) AS nth FROM m),
s AS (SELECT source_system, min(received_at) AS started, max(received_at) AS ended, count(*)::BIGINT AS records
      FROM n GROUP BY source_system, nth),
r AS (SELECT *, lead(started) OVER (PARTITION BY source_system ORDER BY started) AS resumed FROM s)
SELECT r.*, (SELECT count(*) FROM ballot_feed b WHERE b.received_at > r.ended
             AND (r.resumed IS NULL OR b.received_at < r.resumed))::BIGINT AS others FROM r"""
