"""Comparing a query's rows with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

TABLES = ["ballots", "ballot_feed", "electors", "state_codes", "party_odds", "recipients",
          "registered_voters"]


def duck(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(seq) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=_key)


def assert_same(spark_df, con, sql: str) -> None:
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    extra = [r for r in got if r not in want][:5]
    missing = [r for r in want if r not in got][:5]
    assert got == want, f"only in Spark: {extra}; only in SQL: {missing}"
