"""Quality rules whose cutoffs are certified not to reject good text.

Each rule measures one defect of a text.  Its cutoff is lowered, per stratum, as far as
labelled good documents allow: the exact binomial upper bound on the share of good documents
that all rules together would reject must stay below the permitted risk.  How many good
documents may lie beyond the cutoffs follows from the number of labels alone, and the rules of a
stratum share that number.  The error budget is divided among the strata.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut
from ballotspark.llm.training import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Defects, each as a share or mean that grows with the defect.
RULES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
STRATA = (200, 1000)        # word counts that part short, middling and long texts
RISK, ERROR = 0.01, 0.05    # share of good text that all rules together may reject; chance that any bound fails


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words inside a three-word
    window that the text has twice or more."""
    text = text or ""
    words = WORD.findall(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += WORD.search(line) is not None
        seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered, end = 0, 0
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), repeated_lines, covered


def measured(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the whole numbers in the columns ``more``, and the five counts per row; a null text
    counts as empty."""
    keys = ["doc_id", *more]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({**rows[keys], **pd.DataFrame([text_counts(t) for t in rows.text], columns=COUNTS)})
    return docs.select(*keys, "text").mapInPandas(run, ", ".join(f"{c} long" for c in keys + COUNTS))


def _stratum() -> Column:
    return sum(((F.col("n_words") >= n).cast("int") for n in STRATA), F.lit(0))


def risk_bound(rejected: int, n: int, error: float) -> float:
    """Largest rejection rate that still makes ``rejected`` or fewer of ``n`` as likely as ``error``."""
    if rejected >= n:
        return 1.0
    i = np.arange(rejected + 1)
    choose = np.concatenate([[0.0], np.cumsum(np.log((n - i[1:] + 1) / i[1:]))])
    low, high = rejected / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        tail = np.exp(choose + i * math.log(p) + (n - i) * math.log1p(-p)).sum()
        low, high = (p, high) if tail > error else (low, p)
    return high


def permitted_rank(n: int, risk: float, error: float) -> int:
    """The largest ``m`` such that rejecting what exceeds the ``m``-th highest of ``n`` good documents is
    certified; 0 if none is.  It may be shared: ranks of several rules that add up to it are
    certified together."""
    return bisect_left(range(min(n, int(n * risk) + 1)), True, key=lambda r: risk_bound(r, n, error) > risk)


def ranked_value(good: np.ndarray, rank: int, times: np.ndarray | None = None) -> float:
    """The ``rank``-th highest value; infinite for rank 0.  ``times`` tells how many good documents have
    each value, one if missing."""
    if not rank:
        return math.inf
    order = np.argsort(good)[::-1]
    times = np.ones(len(good), np.int64) if times is None else times
    return float(good[order][np.searchsorted(np.cumsum(times[order]), rank)])


def certified_cutoff(good: np.ndarray, risk: float, error: float) -> float:
    """The lowest cutoff that a single rule may have; infinite if none is certified."""
    return ranked_value(good, permitted_rank(len(good), risk, error))


def fit_cutoffs(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[tuple[int, str], float]:
    """A cutoff per stratum and rule, from all good documents outside the held-out fifth.

    Of several labels for one document the largest counts, and equal texts count once.  Documents are
    counted by value.  Narrow ranges of values show first where a cutoff lies, so that only the
    values in that range are collected.
    """
    marks = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").alias("label")).where("label = 1").select("doc_id"))
    good = (measured(docs.select("doc_id", "text", F.xxhash64("text").alias("hashed")), "hashed").join(marks, "doc_id")
            .groupBy("doc_id").agg(F.min(F.struct("hashed", *COUNTS)).alias("own")).select("own.*").distinct())
    pairs = ", ".join(f"'{rule}', {value}" for rule, value in RULES.items())
    counts = cut(good.select(_stratum().alias("stratum"), F.expr(f"stack({len(RULES)}, {pairs}) as (rule, value)"))
                 .groupBy("stratum", "rule", "value").agg(F.count("*").alias("n"))
                 .withColumn("cell", F.floor(256 * F.log2(F.col("value") + 1e-6))))

    cells = defaultdict(dict)
    for r in counts.groupBy("stratum", "rule", "cell").agg(F.sum("n").alias("n")).collect():
        cells[r.stratum, r.rule][r.cell] = r.n
    ranks = {}
    for stratum, rule in cells:
        whole = permitted_rank(sum(cells[stratum, rule].values()), risk, error / (len(STRATA) + 1))
        # As even as can be; the first rules get what is over.
        ranks[stratum, rule] = (whole + len(RULES) - 1 - list(RULES).index(rule)) // len(RULES)
    within = {key: ranked_value(np.array([*own], float), ranks[key], np.array([*own.values()])) for key, own in cells.items()}
    within = {key: int(cell) for key, cell in within.items() if cell < math.inf}
    there = reduce(Column.__or__, ((F.col("stratum") == s) & (F.col("rule") == rule) & (F.col("cell") == cell)
                                   for (s, rule), cell in within.items()), F.lit(False))
    values = defaultdict(dict)
    for r in counts.where(there).collect():
        values[r.stratum, r.rule][r.value] = r.n
    cutoffs = {(s, rule): math.inf for s in range(len(STRATA) + 1) for rule in RULES}
    for key, own in values.items():
        above, below = (sum(n for cell, n in cells[key].items() if sign * cell > sign * within[key]) for sign in (1, -1))
        cutoffs[key] = ranked_value(np.array([math.inf, *own, -math.inf]), ranks[key], np.array([above, *own.values(), below]))
    return cutoffs


def quality_verdicts(docs: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """The counts of every row, ``base_failed`` (fewer than 50 words, or over half of them in
    repeated windows) and ``kept``: neither that nor beyond a certified cutoff."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    beyond = reduce(Column.__or__, ((_stratum() == s) & (F.expr(RULES[rule]) > F.lit(cut))
                                    for (s, rule), cut in cutoffs.items() if cut < math.inf), F.lit(False))
    return measured(docs).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & ~beyond)
