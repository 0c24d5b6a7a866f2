"""Ranked lexical search against its SQL and on odd rows.  All texts are made up."""

from __future__ import annotations

import random

import duckdb
import pytest

from ballotspark.llm import lexical_search
from tests.llm.helpers import documents, odd_texts, words


def _expected(docs, items):
    con = duckdb.connect()
    frames = [docs.select("doc_id", "text").toPandas(), items.select("item_id", "text").toPandas()]
    for name, frame in zip(("documents", "benchmark"), frames, strict=True):
        con.register(name, frame)
    return sorted(con.execute(lexical_search.BEST_DOCUMENTS_SQL).fetchall())


def _items(spark, texts):
    return spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "item_id long, text string, score double")


@pytest.mark.parametrize("group", [7, 2048])
def test_equals_sql(spark, monkeypatch, group):
    """Few words, so that masks and scores repeat; one item asks for more than 64 terms."""
    monkeypatch.setattr(lexical_search, "GROUP_DOCS", group)
    rng, vocabulary = random.Random(4), [w.upper() if i % 3 else w for i, w in enumerate(words(3, 100))]
    frequent = [1 / (i + 1) for i in range(100)]
    texts = odd_texts() + [", ".join(rng.choices(vocabulary, frequent, k=rng.randrange(1, 60))) for _ in range(400)]
    asked = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 3, 12, 40)] + [" ".join(vocabulary), "é ß nowhere", "", None, "!?"]
    docs, items = documents(spark, texts), _items(spark, asked)
    got = lexical_search.best_documents(docs.repartition(3), items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _expected(docs, items)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 100)
    docs, items = documents(spark, [" ".join(words(i % 5, 9)) for i in range(40)]), _items(spark, [" ".join(words(i, 9)) for i in range(9)])
    assert sorted(map(tuple, lexical_search.best_documents(docs, items).collect())) == _expected(docs, items)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b"), ("x", "b"), (None, "c")], "item_id string, text string")
    got = lexical_search.best_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(map(tuple, got), key=str) == [("x", 1, 3), ("x", 2, 3), ("x", 3, None), (None, 1, 4)]
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(words(1, 500)).encode()
    whole = lexical_search.term_counts(text)
    monkeypatch.setattr(lexical_search, "PIECE", 10)
    assert lexical_search.term_counts(text) == whole and whole.total() == 500
