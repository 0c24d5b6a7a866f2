"""Renewing the elector table from the voters on the roll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.operators.lookup import bounded_broadcast
from ballotspark.plans.results import STATE_WINNERS_SQL

LEAST = 3       # electors that every state gets


def reapportion(electors: DataFrame, registered: DataFrame) -> DataFrame:
    """``state, registered, electors, new_electors``: the same number of electors in all, given out by
    equal proportions.

    A state's claim to its next elector falls with each one it has, so all electors can be given at
    once: to the highest claims.  Claims are compared by their squares.  Two different ones differ by far more
    than the last digit kept, so equal ones are equal exactly and go by state name.  A state may have
    three billion voters.
    """
    rows = electors.select("state", "electors").join(
        bounded_broadcast(registered.select("state", F.col("registered").alias("voters"))), "state", "left")
    rows = rows.select("state", F.coalesce("voters", F.lit(0)).cast("long").alias("registered"), "electors")
    total, states = rows.agg(F.sum("electors"), F.count("*")).first()
    rest = max((total or 0) - LEAST * states, 0)
    seat = F.col("seat").cast("decimal(6,0)")
    square = (F.col("registered").cast("decimal(12,0)") * F.col("registered").cast("decimal(12,0)")).cast("decimal(19,0)")
    claim = (square * F.lit(10**12).cast("decimal(13,0)")).cast("decimal(31,0)") / (seat * (seat + 1)).cast("decimal(6,0)")
    claims = rows.withColumn("seat", F.explode(F.sequence(F.lit(1), F.lit(rest)))) if rest else rows.limit(0).withColumn("seat", F.lit(1))
    # At most as many rows as states times electors.
    nth = F.row_number().over(Window.orderBy(claim.desc(), "state"))
    given = claims.withColumn("nth", nth).where(F.col("nth") <= rest).groupBy("state").agg(F.count("*").alias("more"))
    return (rows.join(given, "state", "left")
            .select("state", "registered", "electors", (F.coalesce("more", F.lit(0)) + LEAST).alias("new_electors")))


def with_winners(apportioned: DataFrame, winners: DataFrame) -> DataFrame:
    """Add the party that won each state, NULL if none did."""
    return apportioned.join(bounded_broadcast(winners.select("state", "party")), "state", "left")


def elector_totals(decided: DataFrame) -> DataFrame:
    """Per party, present and new electors of the states it won."""
    return (decided.where(F.col("party").isNotNull()).groupBy("party")
            .agg(F.sum("electors").alias("electors"), F.sum("new_electors").alias("new_electors")))


# Reference SQL (DuckDB).
REAPPORTIONED_ELECTORS_SQL = """
WITH s AS (SELECT e.state, coalesce(r.registered, 0)::HUGEINT AS registered, e.electors FROM electors e LEFT JOIN registered_voters r USING (state)),
t AS (SELECT (sum(electors) - 3 * count(*))::BIGINT AS rest FROM s),
c AS (SELECT state, row_number() OVER (ORDER BY registered * registered * 1000000000000 // (n * (n + 1)) DESC, state) AS nth
      FROM s, (SELECT unnest(range(1, rest + 1)) AS n FROM t)),
g AS (SELECT state, count(*) AS more FROM c, t WHERE nth <= rest GROUP BY ALL),
w AS (""" + STATE_WINNERS_SQL + """)
SELECT s.state, s.registered::BIGINT AS registered, s.electors, (3 + coalesce(more, 0))::BIGINT AS new_electors, w.party
FROM s LEFT JOIN g USING (state) LEFT JOIN w USING (state)"""
