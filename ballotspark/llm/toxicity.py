"""Toxic passages as maximum-scoring segments of token log-odds.

A token's score is how much likelier its documents are toxic than average.  The share is
smoothed by a Dirichlet prior centred on that of all words with the same first letters, so
an unseen inflection of an insult still counts.  One linear scan finds all
segments whose total score can't be raised by growing or shrinking them.  How
often chance makes such a segment in clean text of that length follows an extreme-value
law; those expectations, added over a document's segments, give its score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut, text_column
from ballotspark.llm.training import SAMPLE_ROWS, labelled_texts

TOKEN = re.compile(r"\w+")
STEM = 4                # letters that words share a prior by
PRIOR = 8.0             # documents that the prior counts as
DRIFT = 0.7             # taken off each token, so that neutral text falls
SCHEMA = "score double, passages array<struct<start:int, end:int, score:double>>"


def _tokens(text: str | None) -> list[str]:
    """Words in lower case; found first, since some letters grow when lower-cased."""
    return [t.lower() for t in TOKEN.findall(text or "")]


def maximal_segments(values: np.ndarray) -> list[tuple[int, int, float]]:
    """``(start, end, total)`` of all maximal-scoring segments, by one pass over the
    positive values.  Each candidate remembers the nearest earlier one that starts lower."""
    after = np.cumsum(values)
    found: list[tuple[int, int, float, float, int]] = []     # start, end, low, high, nearest lower
    for i in np.flatnonzero(values > 0).tolist():
        start, low, high = i, float(after[i] - values[i]), float(after[i])
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            start, low, back = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = back
        found.append((start, i + 1, low, high, at))
    return [(s, e, high - low) for s, e, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Token scores and the extreme-value law of clean text."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    rate: float = 1.0           # how fast high segments become rare in clean text
    cutoff: float = 0.0         # evidence at which a document counts as toxic
    width: float = 1.0

    def values(self, tokens: list[str]) -> np.ndarray:
        word, stem = self.words.get, self.stems.get
        return np.array([s if (s := word(t)) is not None else stem(t[:STEM], 0.0) for t in tokens]) - DRIFT

    def evidence(self, tokens: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """How unlikely chance made the segments, and those it rarely makes.

        The negative log of the expected number of chance segments is summed over
        significant segments; without any, the best segment's counts."""
        least = math.log(len(tokens) + 1)
        segments = maximal_segments(self.values(tokens)) if tokens else []
        rare = [(s, e, self.rate * total - least) for s, e, total in segments]
        significant = [x for x in rare if x[2] > 0]
        return (sum(x[2] for x in significant) if significant else max((x[2] for x in rare), default=-least)), significant

    def score(self, text: str | None) -> dict:
        tokens = _tokens(text)
        evidence, segments = self.evidence(tokens)
        score = 1 / (1 + math.exp(min(50, max(-50, -(evidence - self.cutoff) / self.width))))
        passages = []
        if segments:
            at = [m.span() for m in TOKEN.finditer(text)]
            passages = [{"start": at[s][0], "end": at[e - 1][1], "score": v} for s, e, v in segments]
        return {"score": score, "passages": passages}


def _token_scores(texts: DataFrame) -> tuple[dict[str, float], dict[str, float], np.ndarray, np.ndarray]:
    """Scores of words and stems, and how the scores spread over clean text."""
    per_text = texts.dropDuplicates(["text"]).select("label", F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))).alias("tokens"))
    size = {r["label"]: r["n"] for r in per_text.groupBy("label").agg(F.count("*").alias("n")).collect()}
    base = (size.get(1, 0) + 0.5) / (sum(size.values()) + 1)
    counts = (per_text.select("label", F.explode("tokens").alias("word")).groupBy("word")
              .agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    words = counts.toPandas()
    words["stem"] = words.word.str[:STEM]
    stems = words.groupby("stem")[["toxic", "all"]].sum()

    def odds(share):
        return np.log(share / (1 - share)) - math.log(base / (1 - base))

    share = (stems.toxic + PRIOR * base) / (stems["all"] + PRIOR)
    stem_scores = odds(share)
    prior = share.loc[words.stem].to_numpy()
    words["score"] = odds((words.toxic + PRIOR * prior) / (words["all"] + PRIOR))
    own = words[(words["all"] >= 3)]
    return (dict(zip(own.word, own.score, strict=True)), stem_scores.to_dict(),
            words.score.to_numpy() - DRIFT, (words["all"] - words.toxic).to_numpy(float))


def _decay(values: np.ndarray, weights: np.ndarray) -> float:
    """The positive root of the mean of ``exp(rate * value)`` = 1 over clean tokens."""
    if not weights.sum() or not (values[weights > 0] > 0).any():
        return 1.0
    low, high = 1e-3, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        with np.errstate(over="ignore"):
            low, high = (mid, high) if np.average(np.exp(mid * values), weights=weights) < 1 else (low, mid)
    return low


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from about ``most`` labelled documents outside the held-out fifth.

    Half of them give token scores; the other half, which those scores haven't seen, sets the
    evidence that best parts toxic from clean.  Without both labels nothing is toxic.
    """
    texts = cut(labelled_texts(docs, labels.select("doc_id", "toxic"), "toxic", most))
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    model = ToxicityModel()
    model.words, model.stems, values, weights = _token_scores(texts.where(half == 0))
    model.rate = _decay(values, weights)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [model.evidence(_tokens(t))[0] for t in rows.text]
            yield pd.DataFrame({"label": rows.label, "evidence": found})

    seen = texts.where(half == 1).select("text", "label").mapInPandas(weigh, "label int, evidence double").toPandas()
    toxic, clean = (np.sort(seen.evidence[seen.label == k]) for k in (1, 0))
    if not len(toxic) or not len(clean):
        model.cutoff = math.inf
        return model
    # The extreme-value scale of clean text is the unit in which scores fall off.
    model.width = max(float(np.std(clean)) * math.sqrt(6) / math.pi, 0.1)
    at = np.unique(seen.evidence)
    middle = np.concatenate([[at[0] - 1], (at[1:] + at[:-1]) / 2, [at[-1] + 1]])
    wrong = np.searchsorted(toxic, middle) + len(clean) - np.searchsorted(clean, middle)
    best = np.flatnonzero(wrong == wrong.min())
    model.cutoff = float(middle[best[len(best) // 2]])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, toxic from 0.5) and ``passages`` (code-point spans of all
    significant ones) per row.  Null and empty texts score like text without any insult."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows.doc_id, **pd.DataFrame([model.score(t) for t in rows.text],
                                                                     columns=["score", "passages"])})
    return text_column(docs).mapInPandas(run, "doc_id long, " + SCHEMA)


def is_toxic(model: ToxicityModel) -> Column:
    """A condition on the column ``text``."""
    @F.pandas_udf("boolean")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t)["score"] >= 0.5 for t in texts], dtype=bool)
    return judge(F.col("text"))
