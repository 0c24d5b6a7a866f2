"""Near-duplicate documents by SetSketch registers.

Every document becomes a set of word shingles.  Each of its registers holds the
truncated, exponentially spaced minimum of one hash function over that set, so the
sketches of two texts merge by maximum and agree the more, the more alike the sets are.
Documents that agree in a whole band of registers fall into one candidate cluster.
Inside a cluster, pairs whose registers make the wanted similarity too unlikely are
passed over and the others are compared on their full sets.

Equal sets are handled as one node, so copies never meet each other.  A cluster of more
than ``BLOCK`` nodes is cut into blocks.  Each block is first compared with itself and
with the cluster's hub, the node that shares most bands with others; only nodes not
linked to the hub are then compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.llm.components import connected_components
from ballotspark.llm.storage import cut, row_key
from ballotspark.llm.words import shingle_sets

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
SPACING = 1.02      # base of the exponential spacing
RATE = 20.0         # rate of the exponential values
BLOCK = 512         # nodes compared at once
_LOG = np.log(SPACING)
_rng = np.random.default_rng(23)
_SCALE = _rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_BAND = _rng.integers(0, 2**62, (BANDS, ROWS), dtype=np.int64) * 2 + 1      # keys of different bands differ


def registers(items: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes: ``floor(1 - log_b(min h))`` with
    exponential ``h``; larger for smaller minima, so sketches merge by maximum."""
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    x = (items ^ (items >> np.uint64(32))).astype(np.uint32)
    for i in range(0, len(x), 256):
        np.minimum(least, (x[i:i + 256, None] * _SCALE + _SHIFT).min(axis=0), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / _LOG), 0, 2**16 - 1).astype(np.uint16)


def _shares(x: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds another whose extra mass is ``x``."""
    return -np.log1p(-x * (SPACING - 1) / SPACING) / _LOG


def log_likelihood(jaccard: np.ndarray, above: np.ndarray, below: np.ndarray, n_a, n_b) -> np.ndarray:
    """Joint log-likelihood of a similarity, given how many registers of the first
    document are above and below those of the second, and both set sizes."""
    u = n_a / (n_a + n_b)
    v = 1 - u
    more = np.clip(_shares(np.maximum(u - v * jaccard, 0)), 1e-9, 1)
    less = np.clip(_shares(np.maximum(v - u * jaccard, 0)), 1e-9, 1)
    same = np.clip(1 - more - less, 1e-9, 1)
    return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)


_GRID = np.linspace(0, 1, 41)


def plausible(a: np.ndarray, others: np.ndarray, n_a: int, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Which ``others`` may reach ``similarity`` with ``a``: those whose likelihood at or
    above it is within five standard errors of the best one."""
    above, below = (a > others).sum(axis=1), (a < others).sum(axis=1)
    ok = np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b)
    ok &= REGISTERS - above - below >= REGISTERS * similarity - 6 * np.sqrt(REGISTERS * similarity * (1 - similarity))
    at = np.flatnonzero(ok)
    if len(at):
        curve = log_likelihood(_GRID[:, None], above[at], below[at], n_a, n_b[at])
        ok[at] = curve[_GRID >= similarity - 1e-9].max(axis=0) >= curve.max(axis=0) - 12.5
    return ok


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, hashed, n_shingles, digest, registers, bands)`` per document; ``hashed`` is its
    row key, the digest identifies the shingle set and is null for an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, regs, bands = [], [], [], []
            for items in shingle_sets(batch.column(1), width):
                sizes.append(len(items))
                if not len(items):
                    digests.append(None)
                    regs.append(None)
                    bands.append([])
                    continue
                digests.append(digest(items))
                k = registers(items)
                regs.append(k.tobytes())
                bands.append((k.reshape(BANDS, ROWS).astype(np.int64) * _BAND).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(regs, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "hashed", "n_shingles", "digest", "registers", "bands"])
    return docs.select("doc_id", "text", row_key().alias("hashed")).mapInArrow(
        run, "doc_id long, hashed long, n_shingles long, digest long, registers binary, bands array<long>")


def digest(items: np.ndarray) -> int:
    """One number for a whole set."""
    odd = items * np.uint64(0xD6E8FEB86659FD93)
    both = np.array([np.bitwise_xor.reduce(odd ^ (odd >> np.uint64(29)))]) + items.sum(keepdims=True)
    return int(both.view(np.int64)[0])


def _candidates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between nodes of one band, each to the band's smallest node, and how many
    nodes each node meets in its bands."""
    members = (sketches.where("digest is not null").select("digest", "bands").dropDuplicates(["digest"])
               .select("digest", F.explode("bands").alias("key")))
    shared = members.groupBy("key").agg(F.min("digest").alias("lead"), F.count("*").alias("n")).where("n > 1")
    met = cut(members.join(shared, "key").groupBy("digest", "lead").agg(F.sum("n").alias("n")))
    return (met.select(F.col("digest").alias("a"), F.col("lead").alias("b")),
            met.groupBy("digest").agg(F.sum("n").alias("met")))


class _Links:
    """Union by smallest member within one task."""

    def __init__(self, n: int):
        self.root = list(range(n))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.find(i), self.find(j)))
        self.root[j] = i


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _compare(rows: pa.Table, width: int, percent: int) -> pa.RecordBatch:
    """Links within one block.  Rows of side 0 are compared with all others; rows of
    side 1 only with side 0.  The hub, if any, marks the nodes linked to it."""
    sets, nodes = [], {}
    for k, items in enumerate(shingle_sets(rows["text"], width)):
        node = rows["digest"][k].as_py()
        if node not in nodes and len(items) and digest(items) == node:
            nodes[node] = len(sets)
            sets.append((k, items))
    picked = [k for k, _ in sets]
    ids = list(nodes)
    n = len(ids)
    side = np.array([rows["side"][k].as_py() for k in picked])
    hub = [i for i, k in enumerate(picked) if rows["hub"][k].as_py()]
    regs = np.stack([np.frombuffer(rows["registers"][k].as_py(), np.uint16) for k in picked]) if n else None
    size = np.array([len(s) for _, s in sets])
    links = _Links(n)
    for i in [*hub, *(x for x in range(n) if x not in hub)]:
        if side[i]:
            continue
        for j in np.flatnonzero(plausible(regs[i], regs, size[i], size, percent / 100)):
            if links.find(i) != links.find(j) and _similar(sets[i][1], sets[j][1], percent):
                links.join(i, j)
    centre = links.find(hub[0]) if hub else -1
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([ids[links.find(i)] for i in range(n)], pa.int64()),
         pa.array([links.find(i) == centre for i in range(n)], pa.bool_())], names=["a", "b", "settled"])


def _by_block(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the rows of every (cluster, part, other) block; blocks arrive one after
    another, so a task holds one at a time, and of equal sets one text."""
    keys = ["cluster", "part", "other"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        seen: set[int] = set()
        key = None
        for batch in batches:
            columns = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in keys])
            cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i == j:
                    continue
                now = tuple(columns[:, i])
                if now != key and kept:
                    yield _compare(pa.Table.from_batches(kept), width, percent)
                    kept = []
                if now != key:
                    seen = set()
                key = now
                block = batch.slice(i, j - i)
                fresh = []
                for k, node in enumerate(block["digest"].to_pylist()):
                    if node not in seen:
                        seen.add(node)
                        fresh.append(k)
                if fresh:
                    kept.append(block if len(fresh) == len(block) else block.take(pa.array(fresh)))
        if kept:
            yield _compare(pa.Table.from_batches(kept), width, percent)

    return (rows.select(*keys, "digest", "side", "hub", "registers", "text")
            .repartition(*keys).sortWithinPartitions(*keys, F.desc("hub"))
            .mapInArrow(run, "a long, b long, settled boolean"))


def _verified(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between set digests."""
    edges, met = _candidates(sketches)
    clusters = connected_components(edges).select(F.col("node").alias("digest"), F.col("component").alias("cluster"))
    size = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    # Copies are reduced to one row before any join, so that many of them never meet in one task.
    nodes = (sketches.where("digest is not null").groupBy("digest").agg(F.min("hashed").alias("hashed"))
             .join(clusters, "digest").join(met, "digest").join(size, "cluster")
             .withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("digest"), "parts").cast("int")))
    nodes = nodes.join(sketches.select("hashed", "registers"), "hashed").dropDuplicates(["hashed"])
    nodes = cut(nodes.join(docs.select(row_key().alias("hashed"), "text"), "hashed").drop("hashed"))
    hubs = (nodes.where("parts > 1").groupBy("cluster")
            .agg(F.max(F.struct("met", "digest")).alias("top")).select("cluster", F.col("top.digest").alias("digest")))
    hubs = nodes.join(hubs, ["cluster", "digest"]).select(
        "cluster", "digest", "registers", "text", "parts", F.lit(0).alias("side"), F.lit(True).alias("hub"))
    hubs = hubs.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    plain = nodes.withColumns({"side": F.lit(0), "hub": F.lit(False), "other": F.lit(-1)})
    first = cut(_by_block(hubs.withColumn("other", F.lit(-1)).unionByName(plain, allowMissingColumns=True),
                          width, percent))

    large = nodes.where("parts > 1")
    settled = first.where("settled").select(F.col("a").alias("digest")).distinct()
    loose = large.join(settled, "digest", "left_anti")
    count = loose.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("others"))
    ask = (loose.join(count, "cluster").withColumn("other", F.pmod(F.xxhash64("digest"), "others").cast("int"))
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("side", F.lit(0)))
    told = (large.join(count, "cluster").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
            .withColumn("side", F.lit(1)))
    second = _by_block(ask.unionByName(told).withColumn("hub", F.lit(False)), width, percent)
    return first.select("a", "b").union(second.select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of at least
    ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of its group),
    ``kept`` (it is that smallest one), ``hashed``, its row key, and ``linked``, a number that the
    rows of a group share.  A text with fewer than ``width`` words is one
    shingle.  A null or empty text has none, links with nothing and is kept.  A row
    without a doc_id links others, but is never kept if its group has another.  Repeated rows all count.
    """
    sketches = cut(sketch(docs, width))
    links = connected_components(_verified(docs, sketches, width, percent))
    per_set = (sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("least"))
               .join(links.withColumnRenamed("node", "digest"), "digest", "left")
               .select("digest", "least", F.coalesce("component", "digest").alias("component")))
    smallest = per_set.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = per_set.join(smallest, "component").select("digest", "component_id", F.col("component").alias("linked"))
    return (sketches.select("doc_id", "hashed", "n_shingles", "digest").join(groups, "digest", "left")
            .select("doc_id", "hashed", "linked", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, also where several share a doc_id or have
    none; of equal rows one stays."""
    alone = F.when(F.col("linked").isNull(), F.col("hashed"))
    kept = (near_duplicates(docs, width, percent).where("kept").groupBy("linked", alone.alias("alone"))
            .agg(F.min("hashed").alias("hashed")).select("hashed"))
    return (docs.select(F.struct("*").alias("doc"), row_key().alias("hashed")).join(kept, "hashed")
            .dropDuplicates(["hashed"]).select("doc.*"))
