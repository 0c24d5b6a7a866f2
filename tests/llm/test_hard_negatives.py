"""Hard negatives against an exhaustive search.  All vectors are made up."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows, is_anchor):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(is_anchor, rows):
        scored = sorted((-sum(x * y for x, y in zip(rows[a][1], v, strict=False)), i) for i, (_, v) in rows.items() if i != a)
        same = [(s, i) for s, i in scored if rows[i][0] == rows[a][0]][:5]
        for p, i in same:
            fit = [(s, j) for s, j in scored if rows[j][0] != rows[a][0] and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out += [(a, i, r + 1, j, -p, -s) for r, (s, j) in enumerate(fit)]
    return sorted(out)


def _rows(kind: str, n: int = 700):
    rng = np.random.default_rng(8)
    if kind == "grouped":                       # tight groups, so that most cells are never visited
        data = rng.normal(size=(20, 10))[rng.integers(0, 20, n)] + rng.normal(size=(n, 10)) * 0.03
    elif kind == "ties":
        data = rng.integers(-1, 2, (n, 10)) / 4
    else:
        data = rng.normal(size=(n, 10)) / 3
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "mine") for i, v in enumerate(data)]
    odd = [None, [], [0.5] * 3, [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [0.0] * 10]
    return rows + [(n + i, v, i % 3, None) for i, v in enumerate(odd)] + [(n + 20, [1.0] * 10, None, None), (None, [1.0] * 10, 1, None)]


@pytest.mark.parametrize("kind", ["spread", "grouped", "ties"])
def test_equals_exhaustive_search(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "SEARCH_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 60)        # so that anchors come in several blocks
    rows = _rows(kind)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 20 == 0)


def test_cells_come_by_descending_bound():
    rng = np.random.default_rng(2)
    first, second = rng.normal(size=7), rng.normal(size=5)
    order = list(hard_negatives.visiting_order(first, second))
    assert [b for b, _, _ in order] == sorted((b for b, _, _ in order), reverse=True)
    assert sorted((i, j) for _, i, j in order) == list(itertools.product(range(7), range(5)))
    assert all(b == first[i] + second[j] for b, i, j in order)


def test_repeated_rows_and_empty_tables(spark):
    rows = [r for r in _rows("spread", 60) if r[0] is not None]
    docs = spark.createDataFrame(rows, SCHEMA)
    once = hard_negatives.hard_negatives(docs, F.col("vec_id") % 7 == 0).collect()
    twice = hard_negatives.hard_negatives(docs.union(docs), F.col("vec_id") % 7 == 0).collect()
    assert once and sorted(once) == sorted(twice)
    assert hard_negatives.hard_negatives(docs.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(docs, F.lit(False)).count() == 0
