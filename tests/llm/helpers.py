"""Small document tables, invented for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, chunk string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n)]


def documents(spark, texts, **columns):
    """One document per text, with extra columns whose names operators use themselves."""
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["web"] * len(texts))[i],
             len(t or ""), "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    long = " ".join(words(1, 30_000))
    return [None, "", " \n\t ", "one", "Two words", "é ß 漢字   x", "a " * 500, long, long, " ".join(words(2, 60))]
