"""Chunks that find repeated passages wherever they stand.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from ballotspark.llm import passages
from tests.llm.helpers import documents


def _chunks(text):
    return passages.text_chunks(np.frombuffer(text.encode(), np.uint8))


def test_long_passages_are_never_missed():
    rng = random.Random(4)
    for n in range(300):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
        passage = " ".join([rng.choice(words)] * 80 if n % 3 == 0 else words[:80])
        one, two = (" ".join([*words[a:a + 90], passage, *words[b:b + 90]]) for a, b in ((100, 200), (150, 300)))
        first, second = _chunks(one), _chunks(two)
        assert first[2][np.isin(first[3], second[3])].sum() >= 12


def test_chunks_cover_the_text_and_repetition_stays_small():
    for text in ("", "one", "x" * 62, "x" * 63, "x" * 3_000_000, "ab cd " * 50_000, "é漢 " * 400):
        begins, ends, words, _ = _chunks(text)
        size = len(text.encode())
        assert list(begins) == [0, *ends[:-1]][:len(begins)] and (not size or ends[-1] == size)
        assert words.sum() == len(text.split()) and len(begins) <= 2 + size / 8


def test_a_passage_is_judged_whole_where_only_parts_are_removable(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    # The middle of document 1's passage first stands in document 0, the rest first in document 1.
    texts = [" ".join(words[130:170]), " ".join(words[100:200]), " ".join(words[300:350] + words[100:200])]
    got = passages.repeated_passages(documents(spark, texts)).where("doc_id = 1").orderBy("start").collect()
    assert [r.removable for r in got] == [False, True, False]
    assert all(a.end == b.start for a, b in zip(got, got[1:])) and sum(r.n_words for r in got) > 75
