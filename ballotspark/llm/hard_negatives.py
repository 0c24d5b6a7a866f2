"""Hard-negative mining over embeddings with an inverted multi-index.

Vectors are cut into two halves.  Each half has a codebook, and a pair of codewords forms a
cell.  A cell's rows can't score above the sum of its two half bounds: the query half times
the codeword, plus the query half's length times the codeword's radius.  So every query
visits cells from the highest bound down, and stops as soon as no cell left can add to its
window of scores.  Codebooks are fitted on a bounded sample; all rows are indexed and every
answer is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut

SCALE = 256
CODEWORDS = 12              # per half, so 144 cells
SAMPLE_ROWS = 20_000        # rows that the codebooks are fitted on
BLOCK_QUERIES = 50_000      # queries that are searched together
SCOUT = 8                   # one row in so many is searched first, to learn what scores to expect
SEARCH_ROWS = 8192          # rows that are searched at a time
FOUND = "query int, id long, score long"


def quantised(column: pa.Array, width: int) -> np.ndarray:
    """Rows of ``floor(SCALE * x)``; vectors shorter than ``width`` are filled with zeros."""
    size = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = np.floor(SCALE * column.flatten().to_numpy().astype(np.float64))
    return out


def fit_codebook(points: np.ndarray, words: int = CODEWORDS, rounds: int = 8) -> np.ndarray:
    """Codewords that lie close to the given points (Lloyd's algorithm)."""
    points = np.unique(points, axis=0)
    if len(points) <= words:
        return points
    book = points[np.random.default_rng(5).choice(len(points), words, replace=False)]
    for _ in range(rounds):
        nearest = codes(points, book)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(book))[:, None]
        book = np.where(counts > 0, sums / np.maximum(counts, 1), book)
    return book


def codes(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The nearest codeword of each point."""
    return np.argmin((book * book).sum(1) - 2 * points @ book.T, axis=1)


def visiting_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codewords as ``(bound, i, j)``, by descending sum of their half bounds.

    Both halves are sorted once.  The heap holds the pairs next in line only: one follows
    when its neighbour in the row, or the pair above it in the first column, has been taken.
    """
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a].tolist(), second[b].tolist()
    a, b = a.tolist(), b.tolist()
    heap = [(-x[0] - y[0], 0, 0)] if x and y else []
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i], b[j]
        if j + 1 < len(y):
            heapq.heappush(heap, (-x[i] - y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (-x[i + 1] - y[0], i + 1, 0))


class Windows:
    """Queries, each asking for the best rows whose score lies between ``low`` and ``high``.

    ``same`` tells whether rows must share the query's label or must not.  ``own`` is the id that a
    query leaves out.  ``vector`` names its row in ``vectors``; many queries may share one.
    """

    def __init__(self, vectors, vector, label, own, low, high, same: bool, most: int):
        self.vectors, self.vector, self.label, self.own = vectors, vector, label, own
        self.low, self.high, self.same, self.most = low, high, same, most

    def keep_best(self, query, ids, scores):
        """At most ``most`` rows per query, by descending score and ascending id.  An id counts once."""
        order = np.lexsort((-scores, ids, query))
        query, ids, scores = query[order], ids[order], scores[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
        query, ids, scores = query[new], ids[new], scores[new]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < self.most
        return query[kept], ids[kept], scores[kept]

    def least(self, low, query, scores):
        """``low`` raised to the last score of every query that has all its rows."""
        full = np.arange(len(query)) - np.searchsorted(query, query) == self.most - 1
        low = low.copy()
        low[query[full]] = np.maximum(low[query[full]], scores[full])
        return low


def _search(rows: dict, windows: Windows, found: tuple, low: np.ndarray) -> tuple[tuple, np.ndarray]:
    """Add the rows' answers to those ``found``; ``low`` is the least score that still counts."""
    half = rows["half"]
    at = np.lexsort((rows["right"], rows["left"]))
    data, ids, labels = rows["data"][at], rows["ids"][at], rows["labels"][at]
    left, right = rows["left"][at], rows["right"][at]
    bounds = []
    for book, part, code in ((rows["books"][0], slice(0, half), left), (rows["books"][1], slice(half, None), right)):
        here = np.unique(code)
        away = np.sqrt(((data[:, part] - book[code]) ** 2).sum(1))
        radius = np.zeros(len(book))
        np.maximum.at(radius, code, away)
        queries = windows.vectors[:, part]
        length = np.sqrt((queries ** 2).sum(1))[:, None]
        # A little above the exact bound, so that rounding never hides a row.
        reach = radius[here] + 1e-9 * (1 + np.sqrt((book[here] ** 2).sum(1)))
        bounds.append((here, queries @ book[here].T + length * reach))
    key = left * len(rows["books"][1]) + right
    cells, starts = np.unique(key, return_index=True)
    spans = {int(c): (a, b) for c, a, b in zip(cells, starts, np.append(starts[1:], len(key)), strict=True)}
    (lefts, first), (rights, second) = bounds
    best = np.full(len(windows.vectors), np.inf)            # the lowest score any of a vector's queries still takes
    np.minimum.at(best, windows.vector, np.where(low <= windows.high, low, np.inf))
    visits = {v: visiting_order(first[v], second[v]) for v in np.flatnonzero(best < np.inf).tolist()}
    by_vector = np.argsort(windows.vector, kind="stable")
    ordered = windows.vector[by_vector]
    step = 1
    while visits:
        wanted: dict[int, list[int]] = {}
        for v in list(visits):
            taken = 0
            for bound, i, j in visits[v]:
                if bound < best[v]:
                    del visits[v]
                    break
                cell = int(lefts[i]) * len(rows["books"][1]) + int(rights[j])
                if cell in spans:
                    wanted.setdefault(cell, []).append(v)
                    taken += 1
                    if taken == step:
                        break
            else:
                del visits[v]
        hits = [found]
        for cell, vectors in wanted.items():
            a, b = spans[cell]
            vectors = np.array(vectors)
            scores = windows.vectors[vectors] @ data[a:b].T
            # Only vectors with a score that counts are looked at query by query.
            near = np.flatnonzero(scores.max(1) >= best[vectors])
            begin, end = np.searchsorted(ordered, vectors[near]), np.searchsorted(ordered, vectors[near], "right")
            count = end - begin
            query = by_vector[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
            own = scores[np.repeat(near, count)]
            q, r = np.nonzero((own >= low[query][:, None]) & (own <= windows.high[query][:, None])
                              & ((labels[a:b] == windows.label[query][:, None]) == windows.same))
            other = ids[a:b][r] != windows.own[query[q]]
            hits.append((query[q][other], ids[a:b][r][other], own[q, r][other]))
        found = windows.keep_best(*(np.concatenate(c) for c in zip(*hits, strict=True)))
        low = windows.least(low, found[0], found[2])
        best[:] = np.inf
        np.minimum.at(best, windows.vector, np.where(low <= windows.high, low, np.inf))
        step *= 4
    return found, low


def _nothing() -> tuple:
    return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)


def _answers(index: DataFrame, books: list[np.ndarray], width: int, windows: Windows) -> DataFrame:
    """``query, id, score``: the rows of ``index`` that each query asks for."""
    def searcher(low: np.ndarray):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, least = _nothing(), low
            for batch in batches:
                for start in range(0, len(batch), SEARCH_ROWS):
                    part = batch.slice(start, SEARCH_ROWS)
                    rows = {name: part.column(name).to_numpy() for name in ("ids", "labels", "left", "right")}
                    rows |= {"data": quantised(part.column("vector"), width), "half": width // 2, "books": books}
                    found, least = _search(rows, windows, found, least)
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int32()), pa.array(found[1], pa.int64()),
                                              pa.array(found[2].astype(np.int64))], ["query", "id", "score"])
        return search

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))

    def best(rows: DataFrame, low: np.ndarray) -> DataFrame:
        own = rows.mapInArrow(searcher(low), FOUND).groupBy("query", "id").agg(F.max("score").alias("score"))
        return cut(own.withColumn("rank", rank).where(F.col("rank") <= windows.most).drop("rank"))

    # Few rows first: what they hold keeps most answers of the others from being sent around.
    scouted = best(index.where("scout"), windows.low)
    seen = scouted.orderBy("query", F.desc("score")).toPandas()                # at most ``most`` rows a query
    low = windows.least(windows.low, seen["query"].to_numpy(), seen["score"].to_numpy(np.float64))
    return (scouted.union(best(index.where("not scout"), low)).groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= windows.most))


def _index(rows: DataFrame, books: list[np.ndarray], width: int) -> DataFrame:
    """Every row with its two codewords, stored so that rows of one cell lie together."""
    half = width // 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = quantised(batch.column("vector"), width)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(codes(d, b).astype(np.int32)) for d, b in zip((data[:, :half], data[:, half:]), books, strict=True))],
                [*batch.schema.names, "left", "right"])

    placed = rows.mapInArrow(place, rows.select("*").schema.add("left", "integer").add("right", "integer"))
    return cut(placed.withColumn("scout", F.pmod(F.xxhash64("ids"), F.lit(SCOUT)) == 0)
               .repartitionByRange("left", "right", "ids"))


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For every anchor and each of its best positives, the rows of other labels that score nearly as high.

    ``rows`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on them.  Scores
    are inner products of ``floor(256 * x)``, exact up to 2**53; higher ones come first, ties by smaller
    vec_id.  Positives are the best ``positives`` other rows of the anchor's label; negatives the best
    ``negatives`` rows of other labels with a score of ``least`` to ``most`` per cent of the positive's.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null in vec_id, label or vector, or with a component that isn't finite
    (or beyond 1e100), take no part.
    Shorter vectors count as filled up with zeros.  Rows that share a vec_id are one candidate, by its
    best score; as an anchor, the smallest of them in order counts.  Other columns are ignored.
    """
    spark = rows.sparkSession
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e100))
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
            .withColumns({"ids": F.col("vec_id").cast("long"), "labels": F.col("label").cast("long"),
                          "vector": F.col("embedding").cast("array<double>")})
            .withColumn("asks", F.coalesce(is_anchor, F.lit(False))).select("ids", "labels", "vector", "asks"))
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return spark.createDataFrame([], result)
    picked = rows.select("vector").where(F.rand(1) < 1.2 * SAMPLE_ROWS / total).limit(SAMPLE_ROWS).toArrow()
    sample = quantised(picked.column("vector").combine_chunks(), width)
    books = [fit_codebook(part) if len(part) else np.zeros((1, part.shape[1]))
             for part in (sample[:, :width // 2], sample[:, width // 2:])]
    index = _index(rows.drop("asks"), books, width)
    anchors = cut(rows.where("asks").groupBy("ids").agg(F.min(F.struct("labels", "vector")).alias("r"))
                  .select("ids", "r.*"))
    blocks = 1 + anchors.count() // (BLOCK_QUERIES // positives)
    out = spark.createDataFrame([], result)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("ids"), F.lit(blocks)) == block).toArrow()
        if not len(own):
            continue
        ids, labels = own.column("ids").to_numpy(), own.column("labels").to_numpy()
        vectors = quantised(own.column("vector").combine_chunks(), width)
        every = np.full(len(ids), np.inf)
        near = _answers(index, books, width, Windows(
            vectors, np.arange(len(ids)), labels, ids, -every, every, True, positives)).toPandas()
        anchor, score = near["query"].to_numpy(), near["score"].to_numpy(np.int64)
        found = _answers(index, books, width, Windows(
            vectors, anchor, labels[anchor], ids[anchor], -(-least * score // 100).astype(np.float64),
            (most * score // 100).astype(np.float64),
            False, negatives))
        pairs = spark.createDataFrame(near.assign(anchor_id=ids[anchor], number=np.arange(len(near)))[
            ["number", "anchor_id", "id", "score"]], "query int, anchor_id long, positive_id long, positive_score long")
        out = out.union(found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
                        .join(F.broadcast(pairs), "query").select(*out.columns))
    return out
