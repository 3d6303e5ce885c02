"""Corpus statistics held in arrays of fixed size.

``shingle_loads`` tells how common shingles are. Every shingle of every document is counted in one of ``cells`` counters chosen by
its hash. The table does not grow with the corpus. Rare shingles share a cell's average load,
while one that a noticeable part of the documents contain lifts its cell clearly above it. Operators use the
loads only to put shingles in order, from rare to common, so a collision can cost time but never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankcast.llm.words import hashed_words, shingles, text_blocks

CELLS = 1 << 18
#: Entries of an array that are sent at once, and the tasks that put arrays together.
PIECE, MERGERS = 1 << 14, 8


def _merged(df: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], add: np.ufunc, size: int, kind: type) -> np.ndarray:
    """One array a task, ``of_task`` of the rows that it reads, put together by ``add``, for which 0 changes nothing.

    Arrays travel in pieces, and those that hold anything are added up as they arrive. So a task's memory does not
    grow with the number of tasks before it, and the driver receives a single array.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = of_task(batches).astype(kind)
        for at in range(0, size, PIECE):
            if whole[at : at + PIECE].any():
                yield pa.record_batch([pa.array([at], pa.int64()), pa.array([whole[at : at + PIECE].tobytes()], pa.binary())], ["at", "part"])

    pieces = df.mapInArrow(own, "at long, part binary").rdd.map(lambda r: (r.at, np.frombuffer(r.part, kind)))
    total = np.zeros(size, kind)
    for at, part in pieces.reduceByKey(add, MERGERS).collect():
        total[at : at + len(part)] = part
    return total


def summed_arrays(df: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum of one array a task, ``of_task`` of the rows that it reads."""
    return _merged(df, of_task, np.add, size, kind)


class HashFilter:
    """A bitmap of fixed size (2 MB) that tells hashes outside of a set from those that may be in it."""

    BITS = 24

    def __init__(self, bits: bytes):
        self.bits = bits

    @classmethod
    def of(cls, df: DataFrame, column: str) -> HashFilter:
        """The filter for all values of a long column that holds hashes."""

        def mark(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            seen = np.zeros(1 << cls.BITS >> 3, np.uint8)
            for batch in batches:
                at = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) & ((1 << cls.BITS) - 1)
                np.bitwise_or.at(seen, at >> 3, (1 << (at & 7)).astype(np.uint8))
            return seen

        return cls(_merged(df.select(column), mark, np.bitwise_or, 1 << cls.BITS >> 3, np.uint8).tobytes())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes.astype(np.int64) & ((1 << self.BITS) - 1)
        return (np.frombuffer(self.bits, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def shingle_loads(docs: DataFrame, text: str, kind: np.ndarray, size: int, cells: int = CELLS) -> np.ndarray:
    """Counts of all ``size``-word shingles of ``docs[text]`` by ``hash % cells``."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(cells, np.int64)
        for _, texts in text_blocks(batches, text):
            words, first = hashed_words(texts, kind)
            own = shingles(words, size) if len(words) >= size else np.empty(0, np.uint64)
            ok = np.ones(len(own), bool)
            for cut in first[1:-1]:  # runs that reach into the next text
                ok[max(0, cut - size + 1) : cut] = False
            total += np.bincount((own[ok] % np.uint64(cells)).astype(np.int64), minlength=cells)
        return total

    return summed_arrays(docs.select(text), count, cells, np.int64)
