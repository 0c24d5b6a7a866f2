"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut


BROADCAST_EDGES = 500_000


def _swap(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is
    the smallest node in it.

    Nodes are moved to the smallest neighbour in alternating steps, upwards and then
    downwards, until nothing changes.  Minima are pre-aggregated and no neighbour list
    is ever collected, so a node may have any number of edges.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        # There are at most two nodes to an edge; minima of that many are small enough to send.
        send = F.broadcast if state[0] <= BROADCAST_EDGES else lambda minima: minima
        both = edges.union(_swap(edges))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.where("b > a").join(send(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(send(low), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut(down.union(low.select("a", F.col("m").alias("b"))).distinct())
        now = _state(edges)
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
