"""Declared schemas of the ballot store and the tabulator feed.

Every stored ballot leaf is a nullable string; nesting follows the document
layout of the ballot store.  ``FLAT_FIELDS`` lists the 17 flat column names
used wherever ballots are flattened (ingest, export, de-duplication, merges).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _struct(*names_types):
    return T.StructType([T.StructField(n, t, True) for n, t in names_types])


ADDRESS = _struct(("street", _S), ("city", _S), ("state", _S), ("zip_code", _S))
VOTER = _struct(("voter_id", _S), ("first_name", _S), ("last_name", _S),
                ("address", ADDRESS), ("birth_date", _S), ("gender", _S))
ELECTION = _struct(("type", _S), ("year", _S))
VOTING_CHOICE = _struct(("party", _S))
VOTE = _struct(("voting_date", _S), ("voting_location", _S), ("election", ELECTION),
               ("vote_valid", _S), ("voting_choice", VOTING_CHOICE))

# The stored ballot document (``_id`` is the store's document id).
BALLOT_SCHEMA = T.StructType([
    T.StructField("_id", _S, True),
    T.StructField("voting_time", _S, True),
    T.StructField("voter", VOTER, True),
    T.StructField("vote", VOTE, True),
])

# A ballot as generated, before the store assigns a document id.
BALLOT_SCHEMA_NO_ID = T.StructType(BALLOT_SCHEMA.fields[1:])

# Flat column name -> nested path, in the flat column order.
FLAT_FIELDS: dict[str, str] = {
    "_id": "_id",
    "voting_time": "voting_time",
    "voter_id": "voter.voter_id",
    "first_name": "voter.first_name",
    "last_name": "voter.last_name",
    "street": "voter.address.street",
    "city": "voter.address.city",
    "state": "voter.address.state",
    "zip_code": "voter.address.zip_code",
    "birth_date": "voter.birth_date",
    "gender": "voter.gender",
    "voting_date": "vote.voting_date",
    "voting_location": "vote.voting_location",
    "election_type": "vote.election.type",
    "election_year": "vote.election.year",
    "vote_valid": "vote.vote_valid",
    "party": "vote.voting_choice.party",
}

FLAT_SCHEMA = T.StructType([T.StructField(n, _S, True) for n in FLAT_FIELDS])

# Paths the result queries read.
STATE = "voter.address.state"
PARTY = "vote.voting_choice.party"
VALIDITY = "vote.vote_valid"
GENDER = "voter.gender"
BIRTH_DATE = "voter.birth_date"
VOTING_DATE = "vote.voting_date"
VOTER_ID = "voter.voter_id"
CITY = "voter.address.city"
LOCATION = "vote.voting_location"

# The tabulator feed as delivered.
FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("source_system", _S, True),
    T.StructField("payload", _S, True),
])

ELECTORS_SCHEMA = _struct(("state", _S), ("electors", T.LongType()))
STATE_CODES_SCHEMA = _struct(("state", _S), ("state_code", _S))
RESULTS_SCHEMA = _struct(("state", _S), ("party", _S), ("votes", T.LongType()),
                         ("total_votes", T.LongType()), ("percentage", T.DoubleType()))
