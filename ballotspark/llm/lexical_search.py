"""Ranked lexical search: the best documents for every item of a query table.

Documents are read once per block of items and reduced to the terms that the items ask for.
Then each task groups its documents, item by item, by the mask of item terms that they hold.
A mask's highest possible score follows from its terms alone, so masks are scored from the
most promising down, and the rest are left out once none of them can reach the best found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotspark.llm.storage import cut
from ballotspark.operators.lookup import bounded_broadcast

TOP = 10
BLOCK_BYTES = 8 << 20       # text of the items that are searched together
GROUP_DOCS = 2048           # documents that are grouped by mask at a time
PIECE = 1 << 20

# Per byte: letters A-Z become lower case, digits, other letters and bytes beyond ASCII stay, the rest is a blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# Reference for the ten best documents of every item.
BEST_DOCUMENTS_SQL = r"""
WITH words AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM words GROUP BY ALL),
size AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY ALL),
total AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM size),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY ALL),
asked AS (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (SELECT item_id, doc_id, sum(floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT
    * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN df USING (term) JOIN tf USING (term) JOIN size USING (doc_id), total GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text of any length."""
    body, counts, at = text.translate(_TERM_BYTES), Counter(), 0
    while at < len(body):
        end = body.find(b" ", at + PIECE)
        end = len(body) if end < 0 else end
        counts.update(body[at:end].split())
        at = end
    return counts


def _postings(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, tfs`` of every document that has a term: its number of terms, and which
    of the given ``terms`` it holds how often."""
    lists = T.ArrayType(T.IntegerType())
    fields = docs.select("doc_id").schema.add("n", "long").add("terms", lists).add("tfs", lists)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often, ends = [], [], [], [0]
            for text in batch.column("text"):
                counts = term_counts(text.as_buffer().to_pybytes() if text.is_valid else b"")
                known = [(terms[t], k) for t, k in counts.items() if t in terms]
                sizes.append(counts.total())
                found += [t for t, _ in known]
                often += [k for _, k in known]
                ends.append(len(found))
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, often)]
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *columns],
                                             ["doc_id", "n", "terms", "tfs"])
            yield out.filter(pc.greater(out.column("n"), 0))

    return docs.select("doc_id", "text").mapInArrow(count, fields)


class _Best:
    """The ``top`` highest scores of one item, equal scores by ascending doc_id."""

    def __init__(self, top: int):
        self.top, self.rows, self.least = top, [], 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        self.rows += [(-int(s), i is None, i) for s, i in zip(scores, ids, strict=True)]
        self.rows.sort(key=lambda r: r if r[2] is not None else (*r[:2], 0))
        del self.rows[self.top:]
        if len(self.rows) == self.top:
            self.least = -self.rows[-1][0]


def _search(best: _Best, asked: np.ndarray, weights: np.ndarray, group: dict) -> None:
    """Score the documents of one group for one item, best masks first."""
    spans = [(group["from"][t], group["to"][t]) for t in asked]
    used = [i for i, (a, b) in enumerate(spans) if b > a]
    if not used:
        return
    present = np.zeros((-(-len(used) // 64) * 64, group["docs"]), bool)
    highest = np.zeros(len(present))
    for row, i in enumerate(used):
        a, b = spans[i]
        present[row, group["doc_by_term"][a:b]] = True
        highest[row] = weights[asked[i]] * group["highest"][asked[i]]
    masks = np.ascontiguousarray(np.packbits(present, axis=0).T).view(np.uint64)
    _, first, mask_of = np.unique(masks[:, 0] if masks.shape[1] == 1 else masks, axis=0, return_index=True, return_inverse=True)
    bounds = highest @ present[:, first]
    order = np.argsort(-bounds, kind="stable")
    docs = np.argsort(np.argsort(order)[mask_of.reshape(-1)], kind="stable")      # documents, best mask first
    ends = np.cumsum(np.bincount(mask_of.reshape(-1), minlength=len(first))[order])
    at, width = 0, 1
    while at < len(order) and bounds[order[at]] >= best.least:
        stop = min(at + width, len(order))
        stop = at + int(np.searchsorted(-bounds[order[at:stop]], -best.least, "right"))
        chosen = docs[ends[at - 1] if at else 0:ends[stop - 1]]
        begin, size = group["begin"][chosen], group["size"][chosen]
        place = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        scores = np.add.reduceat(weights[group["terms"][place]] * group["impacts"][place], np.cumsum(size) - size)
        good = scores >= best.least
        if good.any():
            best.add(scores[good], [group["ids"][int(d)].as_py() for d in chosen[good]])
        at, width = stop, width * 2


def _groups(batch: pa.RecordBatch, n_docs: int, n_terms: int, vocabulary: int) -> Iterator[dict]:
    """Documents of a batch in groups, with their terms both by document and by term."""
    for start in range(0, len(batch), GROUP_DOCS):
        part = batch.slice(start, GROUP_DOCS)
        size = pc.list_value_length(part.column("terms")).to_numpy().astype(np.int64)
        terms = part.column("terms").flatten().to_numpy()
        tf = part.column("tfs").flatten().to_numpy().astype(np.int64)
        norm = 25 + np.array([75 * n * n_docs // n_terms for n in part.column("n").to_pylist()], np.int64)
        doc = np.repeat(np.arange(len(part)), size)
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * norm[doc])
        by_term = np.argsort(terms, kind="stable")
        present, first = np.unique(terms[by_term], return_index=True)
        begin, end, highest = np.zeros((3, vocabulary), np.int64)
        begin[present], end[present] = first, np.append(first[1:], len(terms))
        if len(present):
            highest[present] = np.maximum.reduceat(impacts[by_term], first)
        yield {"docs": len(part), "ids": part.column("doc_id"), "terms": terms, "impacts": impacts, "size": size,
               "begin": np.cumsum(size) - size, "doc_by_term": doc[by_term], "from": begin, "to": end, "highest": highest}


def _search_block(docs: DataFrame, items: list, top: int) -> DataFrame | None:
    """``item, doc_id, score``: candidates for the best documents of the block's items, by item number."""
    counts = [term_counts((item.text or "").encode()) for item in items]
    terms = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
    if not terms:
        return None
    postings = cut(_postings(docs, terms))
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.zeros(len(terms), np.int64)
    for term, df in postings.select(F.explode("terms")).groupBy("col").count().collect():     # terms of these items only
        weights[term] = int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))))
    asked = []
    for found in counts:
        which = np.array([terms[t] for t in found], np.int64)
        often = np.array(list(found.values()), np.int64)
        asked.append((which[weights[which] > 0], often[weights[which] > 0]))
    fields = docs.select(F.lit(0).alias("item"), "doc_id").schema.add("score", "long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, kind = [_Best(top) for _ in asked], None
        own = np.zeros(len(weights), np.int64)
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for group in _groups(batch, n_docs, n_terms, len(weights)):
                for b, (which, often) in zip(best, asked, strict=True):
                    own[which] = weights[which] * often
                    _search(b, which, own, group)
                    own[which] = 0
        rows = [(i, r[2], -r[0]) for i, b in enumerate(best) for r in b.rows]
        if rows:
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), kind, pa.int64()), strict=True)],
                                             ["item", "doc_id", "score"])

    return postings.where("size(terms) > 0").mapInArrow(search, fields)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) for each row of ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and other characters beyond ASCII; only A-Z are lower-cased.
    A score sums, over the item's terms with their repeats, the term's rarity times its saturated
    frequency, which long documents need more of.  Returns ``item_id, rank, doc_id, score``, with equal
    scores by ascending doc_id and documents that score 0 left out.

    Null and empty texts match nothing.  Equal items count once; different texts under one item_id are
    ranked apart.  Each row of ``docs`` is a document, so repeated rows are all ranked; a null doc_id
    comes last among equals.  Other columns are ignored.

    Items are searched in blocks of about ``BLOCK_BYTES`` of text, each with its own pass over ``docs``.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.length("text") > 0).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = spark.createDataFrame([], items.select("item_id", F.lit(0).alias("rank")).schema
                                  .add(docs.schema["doc_id"]).add("score", "long"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        scored = _search_block(docs, own, top) if own else None
        if scored is None:
            continue
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)],
                                      items.select(F.lit(0).alias("item"), "item_id").schema)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        found = found.union(scored.withColumn("rank", rank).where(F.col("rank") <= top)
                            .join(bounded_broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return found
