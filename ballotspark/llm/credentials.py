"""Credentials found by their form, with formats learned as probabilistic automata.

Three patterns find assignments, access keys and long hexadecimal numbers.  The strings they
find in a sample train one automaton per kind: a prefix tree whose states are merged
wherever their continuations are statistically alike.  Every other long token of every text is
then scored by how much likelier a format makes it than ordinary tokens do, and counts as a
credential if it scores like the known ones that the format was not trained on.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut, text_column
from ballotspark.llm.training import bounded_sample

# Kind, pattern, group to measure and its least length.
PATTERNS = [
    ("assign", re.compile(r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
                          r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
                          r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["format"]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,15}(?![A-Za-z0-9+/_=-])")
SAMPLE_TEXTS, SAMPLE_STRINGS = 50_000, 2_000
FOUND = 0.95                # share of known credentials that a cutoff lets through
LONGEST = 64                # code points of a string that trains an automaton
UNSEEN = 1e-4
# Characters that an automaton doesn't tell apart.
CLASSES = {c: group for group in ("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ")
           for c in group}


class Automaton:
    """A probabilistic automaton over character classes, inferred from examples."""

    def __init__(self, examples: Iterable[str], caution: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for symbol in [CLASSES.get(c, c) for c in text]:
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.uses.append({})
                state = self.next[state][symbol]
            self.uses[state][""] = self.uses[state].get("", 0) + 1
        self.slack = math.sqrt(0.5 * math.log(2 / caution))
        self._merge()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them differ by no more than chance."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.uses[a].values()), sum(self.uses[b].values())
            if not n or not m:
                continue
            most = self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(symbol, 0) / n - self.uses[b].get(symbol, 0) / m) > most:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's uses to a state and those it leads to."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            for symbol, n in self.uses[b].items():
                self.uses[a][symbol] = self.uses[a].get(symbol, 0) + n
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge(self) -> None:
        """Keep a state only if it is unlike all kept ones, nearest to the root first."""
        kept: dict[int, None] = {0: None}
        queued = {(0, s) for s in self.next[0]}
        waiting = deque(sorted(queued))
        while waiting:
            parent, symbol = waiting.popleft()
            state = self.next[parent][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept[state] = None
            else:
                self.next[parent][symbol] = twin
                self._fold(twin, state)
            fresh = {(k, s) for k in kept for s, child in self.next[k].items() if child not in kept} - queued
            queued |= fresh
            waiting.extend(sorted(fresh))
        self.next = [self.next[k] if k in kept else {} for k in range(max(kept) + 1)]
        self.totals = [sum(u.values()) for u in self.uses[:max(kept) + 1]]
        self.uses = self.uses[:max(kept) + 1]

    def log_likelihood(self, text: str) -> float:
        """Mean log-probability per character."""
        state, total = 0, 0.0
        for c in text:
            symbol = CLASSES.get(c, c)
            share = self.uses[state].get(symbol, 0) / max(self.totals[state], 1) if state >= 0 else 0
            total += math.log(max(share, UNSEEN) / len(symbol))
            state = self.next[state].get(symbol, 0) if share else 0
        return total / max(len(text), 1)


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind number, end, measured string`` of every pattern match that is long enough."""
    low = text.lower()
    named = any(word in low for word in ("passw", "secret", "token", "api"))      # spares most texts the slow pattern
    return [(m.start(), k, m.end(), m.group(group)) for k, (_, pattern, group, least) in enumerate(PATTERNS)
            if k or named for m in pattern.finditer(text) if len(m.group(group)) >= least]


def other_candidates(text: str, base: list[tuple[int, int, int, str]]) -> list[re.Match]:
    """Long tokens outside all pattern matches."""
    begins = sorted(s for s, *_ in base)
    reached = [*accumulate((e for _, _, e, _ in sorted(base)), max)]       # the furthest end of the first matches
    return [m for m in CANDIDATE.finditer(text)
            if not (before := bisect_left(begins, m.end())) or reached[before - 1] <= m.start()]


@dataclass
class FormatModel:
    formats: list[Automaton]
    ordinary: list[Automaton]
    cutoffs: list[float]        # one per format

    def excesses(self, token: str) -> list[float]:
        """How much likelier each format makes a token than what explains it best among ordinary ones."""
        usual = max(o.log_likelihood(token) for o in self.ordinary)
        return [f.log_likelihood(token) - usual for f in self.formats]

    def like_credentials(self, token: str) -> bool:
        return any(x > 0 and x >= cut for x, cut in zip(self.excesses(token), self.cutoffs, strict=True))

    def calibrate(self, known: list[list[str]]) -> None:
        """Set each format's cutoff to what a further credential of its kind reaches with probability
        ``FOUND`` at least; too few known ones leave it open."""
        self.cutoffs = [([-math.inf] + sorted(self.excesses(v)[i] for v in values))[int((1 - FOUND) * (len(values) + 1))]
                        for i, values in enumerate(known)]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        text = text or ""
        base = base_spans(text)
        found = [(s, k, e) for s, k, e, _ in base]
        if self.formats and self.ordinary:
            found += [(m.start(), len(PATTERNS), m.end()) for m in other_candidates(text, base)
                      if self.like_credentials(m.group())]
        return sorted(found)


def fit_formats(docs: DataFrame, texts: int = SAMPLE_TEXTS, strings: int = SAMPLE_STRINGS, longest: int = LONGEST) -> FormatModel:
    """Learn from at most ``strings`` strings of each kind, found in about ``texts`` documents.  Of a
    longer string the first ``longest`` characters are learned.

    Half of the known credentials sets the cutoffs and trains nothing.  The other long tokens may be
    credentials too.  So ordinary text is learned from words too short for one first, then also from those
    long tokens that don't look like credentials beside such words.  Without examples of either sort
    only the patterns find anything.
    """
    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text in rows.text.dropna():
                base = base_spans(text)
                found += [(k, value[:longest]) for _, k, _, value in base]
                found += [(len(PATTERNS), m.group()[:longest]) for m in other_candidates(text, base)]
                found += [(len(KINDS), word) for word in set(WORD.findall(text))]
            yield pd.DataFrame(found, columns=["kind", "value"]).drop_duplicates()

    found = cut(bounded_sample(text_column(docs), texts).mapInPandas(examples, "kind int, value string").distinct())
    by_kind = [sorted(r.value for r in found.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value")
                      .limit(strings).collect()) for k in range(len(KINDS) + 1)]
    *known, long, short = by_kind
    known = [values for values in known if len(values) > 1]
    model = FormatModel([Automaton(v for i, v in enumerate(values) if i % 2) for values in known],
                        [Automaton(short or long)] if short or long else [], [])
    if model.formats and model.ordinary:
        tests = [values[::2] for values in known]
        model.calibrate(tests)
        usual = [token for token in long if not model.like_credentials(token)]
        if usual:
            model.ordinary.append(Automaton(usual))
            model.calibrate(tests)
    return model


def credentials(docs: DataFrame, model: FormatModel) -> DataFrame:
    """Per row ``doc_id``, the number of matches of each pattern and of learned formats,
    ``base_sha256`` (of the pattern matches) and ``spans``, all as ``kind:start:end`` in code points,
    ordered by start and joined by commas.  A null text is empty."""
    def write(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows.text:
                spans = model.spans(text)
                base = write([x for x in spans if x[1] < len(PATTERNS)])
                out.append([*(sum(x[1] == k for x in spans) for k in range(len(KINDS))),
                            hashlib.sha256(base.encode()).hexdigest(), write(spans)])
            yield pd.DataFrame({"doc_id": rows.doc_id, **pd.DataFrame(
                out, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])})

    return text_column(docs).mapInPandas(
        run, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
