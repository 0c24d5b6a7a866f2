"""Small hand-built ballot tables for edge-case tests (all values made up)."""

from __future__ import annotations

from ballotspark.schema import BALLOT_SCHEMA

# id, state, party, validity, gender, birth date; voting date 2023-06-06.
EDGE_ROWS = [
    (1, "Texas", "Republican", "Yes", "Male", "1983-06-12"),
    (2, "Texas", "Republican", "Yes", "Female", "2005-06-06"),
    (3, "Texas", "Democrat", "Yes", "Female", "1960-01-01"),
    (4, "Texas", "Democrat", "No", "Male", "1990-03-15"),
    (5, "Texas", "Democrat", "yes", None, None),
    (6, "Ohio", "Republican", "Yes", "Male", "1970-07-04"),
    (7, "Ohio", "Democrat", "Yes", "Female", "2023-02-30"),
    (8, "Vermont", "Green", "Yes", None, "2000-01-01"),
    (9, "Puerto Rico", "Democrat", "Yes", "Female", "1950-12-31"),
    (10, None, "Democrat", "Yes", "Male", "1999-09-09"),
]


def ballot(doc_id, state, party, valid, gender, birth, voting_date="2023-06-06",
           voting_time="2023-06-06 10:00:00.000000", voter_id="auto", location="1 Main St\nTown"):
    voter = (str(doc_id) if voter_id == "auto" else voter_id, "Ann", "Lee",
             ("1 Elm St", "Town", state, "00001"), birth, gender)
    vote = (voting_date, location, ("Presidential Election", "2023"), valid, (party,))
    return (f"{doc_id:024x}" if isinstance(doc_id, int) else doc_id, voting_time, voter, vote)


def edge_ballots(spark):
    return spark.createDataFrame([ballot(*r) for r in EDGE_ROWS], BALLOT_SCHEMA)


def ballots_from(spark, rows):
    return spark.createDataFrame([ballot(*r) if not isinstance(r, dict) else ballot(**r)
                                  for r in rows], BALLOT_SCHEMA)
