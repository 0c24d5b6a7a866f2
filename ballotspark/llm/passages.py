"""Passages that stand in the texts more than once, found by content-defined chunks.

A gear hash rolls over each text's bytes.  Of every ``REACH`` places in a row, the one with the smallest
hash ends a chunk.  That depends on nearby bytes alone, so texts that share a passage share
the chunks inside it wherever it stands, and no stretch of text goes without an end.  Chunks are grouped by digest; runs of
neighbouring chunks that stand elsewhere as well, in the same text or another, make up a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut
from ballotspark.llm.words import SLICE_BYTES, mix, rolling_digests, text_bytes

REACH = 95              # longest chunk in bytes; the mean is half of it
TINY_BYTES = 16         # equal neighbours up to this size are put together
LEAST_WORDS = 12        # words that the whole chunks of a repeated passage hold
_GEAR = np.random.default_rng(3).integers(0, 2**16, 256, dtype=np.uint16)


def chunk_ends(body: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end.  The gear hash ``h = 2 h + gear[byte]`` over eight bytes
    is summed by doubling, for all positions at once.  Of equal hashes the last one counts."""
    h = _GEAR[body]
    for step in (1, 2, 4):
        h[step:] += h[:-step] << np.uint16(step)
    ends = [np.zeros(0, np.int64)]
    for first in range(0, len(h) - REACH + 1, SLICE_BYTES):
        part = h[first:first + SLICE_BYTES + REACH - 1]
        least = (part.astype(np.int64) << 32) - np.arange(len(part))
        width = 1
        while width < REACH:
            step = min(width, REACH - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = (-least & 0xFFFFFFFF) + first + 1
        ends.append(at[np.diff(at, prepend=0) != 0])
    at = np.unique(np.concatenate(ends))
    return np.append(at[at < len(body)], [len(body)] * bool(len(body))).astype(np.int64)


def text_chunks(body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, number of words that begin in it and digest of every chunk of a text.

    Text that repeats every few bytes would fall into many tiny chunks.  Equal ones in a row become one
    chunk, and from ``REACH`` bytes on its length doesn't matter, since a passage may hold only a part of it."""
    ends = chunk_ends(body)
    begins = np.concatenate([[0], ends])[:-1].astype(np.int64)
    digest = rolling_digests(body, begins, ends)
    size = ends - begins
    alike = np.concatenate([[False], (digest[1:] == digest[:-1]) & (size[1:] <= TINY_BYTES)])[:len(ends)]
    at = np.flatnonzero(~alike)
    times = np.diff(np.append(at, len(ends)))
    most = -(-REACH // np.maximum(size[at], 1))
    begins, ends = begins[at], ends[at + times - 1]
    digest = mix(digest[at] + np.minimum(times, most).astype(np.uint64))
    blank = (body == 32) | (body == 10)
    fresh = np.concatenate([[0], np.cumsum(~blank & np.concatenate([[True], blank])[:-1])])
    return begins, ends, fresh[ends] - fresh[begins], digest


def chunks(docs: DataFrame) -> DataFrame:
    """``row, doc_id, nth, start, end, words, digest``: every chunk with its byte span and the number of
    words that begin in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, starts = text_bytes(batch.column(2))
            for first in range(0, batch.num_rows, 256):
                found = []
                for i in range(first, min(first + 256, batch.num_rows)):
                    own = text_chunks(body[starts[i]:starts[i + 1]])
                    found.append((np.full(len(own[0]), i), np.arange(len(own[0])), *own))
                row, nth, begins, ends, words, digest = map(np.concatenate, zip(*found, strict=True))
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), pa.array(nth.astype(np.int32)),
                     pa.array(begins.astype(np.int32)), pa.array(ends.astype(np.int32)),
                     pa.array(words.astype(np.int32)), pa.array(digest.view(np.int64))],
                    names=["row", "doc_id", "nth", "start", "end", "words", "digest"])
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, nth int, start int, end int, words int, digest long")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages that stand elsewhere too, in the same document or another.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``start`` and ``end`` (UTF-8 bytes; whole chunks, so up to
    a chunk short on either side), ``n_words``, ``first_doc_id`` (the smallest doc_id with one of
    its chunks) and ``removable``: each chunk has an earlier occurrence, by doc_id and then by place, so
    the passage can go without losing its only copy.  A passage of which only parts are removable
    gives one row for each part.  Null and empty texts have no passages.  Rows without
    a doc_id don't count.
    """
    pieces = cut(chunks(docs.where("doc_id is not null")))      # rows are numbered once
    shared = (pieces.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "nth")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    found = (pieces.join(shared, "digest")
             .withColumn("removable", F.struct("doc_id", "row", "nth") > F.col("first")).repartition("row"))
    # Runs are cut where ``removable`` changes, but judged by the words of the whole run.
    nth_alike = F.row_number().over(Window.partitionBy("row", "removable").orderBy("nth"))
    parts = (found.withColumn("run", F.col("nth") - nth_alike).groupBy("row", "doc_id", "removable", "run")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                  F.min("first.doc_id").alias("first_doc_id")))
    in_order = Window.partitionBy("row").orderBy("start")
    begins = F.coalesce(F.col("start") != F.lag("end").over(in_order), F.lit(True)).cast("int")
    whole = parts.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(in_order))
    return (whole.withColumn("passage_words", F.sum("n_words").over(Window.partitionBy("row", "passage")))
            .where(F.col("passage_words") >= least_words)
            .select("doc_id", "start", "end", "n_words", "first_doc_id", "removable"))
