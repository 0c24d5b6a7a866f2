"""Language identification with hyperdimensional profiles.

Each letter is a random vector of plus and minus ones.  Three neighbouring letters, the first
shifted by two places and the second by one, are bound into one vector by
multiplication, and a text is the bundle (sum) of its letter triples.  A language's
prototype is the bundle of its training texts; a text takes the language whose prototype
has the largest cosine with it.

The product of each possible triple with each prototype is tabulated once, so no text
ever builds its long vector.  Random triples are nearly orthogonal, so the length of a
text's vector follows from its triple counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.llm.storage import text_column
from ballotspark.llm.training import SAMPLE_ROWS, held_out

LETTERS = 64            # 0 stands for anything but a letter
DIMENSIONS = 4096
CODES = LETTERS ** 3
LEAST_TEXTS = 50        # about so many train a language that has them, however many languages there are


@cache
def _letters() -> np.ndarray:
    """The letter number of every code point; letters beyond a to z share 37 numbers."""
    table = np.zeros(0x110000, np.uint8)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            table[c] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples of a text and their counts; each has a letter in the middle."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    own = np.concatenate([[0], _letters()[points], [0]]).astype(np.int64)
    middle = np.flatnonzero(own[1:-1])
    return np.unique((own[middle] * LETTERS + own[middle + 1]) * LETTERS + own[middle + 2], return_counts=True)


def prototypes(counts: np.ndarray, seed: int = 5) -> np.ndarray:
    """For each triple and language, the triple's part in the cosine with the language's
    prototype.  ``counts`` has a row of triple counts per language.  What all languages share
    is taken out of the prototypes first."""
    letters = np.random.default_rng(seed).choice(np.float32([-1, 1]), (LETTERS, DIMENSIONS))
    pairs = (np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)[None]).reshape(-1, DIMENSIONS)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    bundles = [np.einsum("pc,pd,cd->d", s.reshape(-1, LETTERS), pairs, letters, optimize=True) for s in shares]
    bundles = [b / max(np.linalg.norm(b), 1e-9) for b in bundles]
    table = np.stack([((pairs * b) @ letters.T).reshape(-1) for b in bundles], axis=1)
    return table.astype(np.float32) / np.float32(DIMENSIONS ** 0.5)


def language_sample(known: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, the same number of each language; all rows of one that has fewer."""
    sizes = known.groupBy("lang").count().collect()
    each = max(most / max(len(sizes), 1), LEAST_TEXTS)
    shares = known.sparkSession.createDataFrame([(r["lang"], int(min(1, each / r["count"]) * (1 << 20))) for r in sizes],
                                                "lang string, share long")
    return (known.join(F.broadcast(shares), "lang")
            .where(F.pmod(F.xxhash64("doc_id", "text", F.lit(17)), F.lit(1 << 20)) < F.col("share")).drop("share"))


def fit_languages(docs: DataFrame, most: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their table, learned from about ``most`` documents with a language and
    outside the held-out fifth.  Rare languages are learned as well as frequent ones."""
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & ~held_out())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for rows in batches:
            for text, lang in zip(rows.text, rows.lang, strict=True):
                codes, n = triples(text)
                total.setdefault(lang, np.zeros(CODES, np.int64))[codes] += n
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "code": at, "n": n[at]})

    found = (language_sample(known, most).select("text", "lang").mapInPandas(count, "lang string, code int, n long")
             .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(found.lang.unique())
    counts = np.zeros((len(names), CODES))
    counts[found.lang.map({x: i for i, x in enumerate(names)}).to_numpy(int), found.code.to_numpy(int)] = found.n
    return names, prototypes(counts) if names else np.zeros((CODES, 0), np.float32)


def languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) per row.  A null text, one
    without a letter, or a model without languages gives ``und`` and 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows.text:
                codes, n = triples(text)
                if not len(codes) or not names:
                    found.append(("und", 0.0))
                    continue
                weight = np.sqrt(n)
                cosine = weight @ table[codes] / np.linalg.norm(weight)
                best = int(cosine.argmax())
                found.append((names[best], float(min(1, max(0, cosine[best])))))
            yield pd.DataFrame({"doc_id": rows.doc_id, **pd.DataFrame(found, columns=["lang_pred", "score"])})
    return text_column(docs).mapInPandas(run, "doc_id long, lang_pred string, score double")
