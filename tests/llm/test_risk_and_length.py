"""The risk that quality rules take together, and credentials in very long texts.  All texts are made up."""

from __future__ import annotations

import random
import time

from ballotspark.llm import credentials, quality


def _text(rng: random.Random) -> str:
    """60 words in which each defect occurs independently of the others."""
    chosen = [rng.choice("abcdefgh") * rng.randrange(2, 9) + str(i) for i in range(60)]
    chosen += ["#" * rng.randrange(1, 40)] * (rng.random() < 0.5)
    lines = [" ".join(chosen[i:i + 10]) for i in range(0, len(chosen), 10)]
    return "\n".join(lines + [rng.choice(["x", "yy"])] * rng.randrange(0, 9))


def test_rules_together_stay_within_the_risk(spark):
    rng = random.Random(7)
    texts = [_text(rng) for _ in range(12_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    labels = spark.createDataFrame([(i, 1) for i in range(6_000)], "doc_id long, quality int")
    cutoffs = quality.fit_cutoffs(docs.where("doc_id < 6000"), labels)
    assert any(cut < float("inf") for cut in cutoffs.values())
    verdicts = quality.quality_verdicts(docs.where("doc_id >= 6000"), cutoffs)
    assert verdicts.where("NOT kept AND NOT base_failed").count() <= quality.RISK * 6_000


def test_candidates_between_matches():
    rng = random.Random(5)
    parts = [rng.choice(["token=abcdefgh12345678", "0123456789abcdef" * 2, "Zx9_Kq7-Lm3/Pw5+Tv1=", "word"]) for _ in range(300)]
    text = " ".join(parts)
    base = credentials.base_spans(text)
    want = [m.span() for m in credentials.CANDIDATE.finditer(text) if all(m.end() <= s or e <= m.start() for s, _, e, _ in base)]
    assert want and [m.span() for m in credentials.other_candidates(text, base)] == want


def test_long_text_in_little_time():
    text = "Zx9_Kq7-Lm3/Pw5+Tv1 token=abcdefgh1234 " * 100_000
    start = time.process_time()
    assert len(credentials.other_candidates(text, credentials.base_spans(text))) == 100_000
    assert time.process_time() - start < 20
