"""Words of many texts as 64-bit hashes, computed for a whole block of texts at once.

Texts are cut at bytes that are not part of a word. Both word definitions here treat every
non-ASCII character as part of a word, so the cut can be made on UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are runs of anything but ASCII white space.
SPACED = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole word (a bijection on 64 bits)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashed_words(texts: list[bytes | None], kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, with A-Z lower-cased, and where each text's words begin.

    Words of text i are ``hashes[first[i]:first[i + 1]]``. A null text has no words.
    """
    data = np.frombuffer(b"\n".join([(t or b"").lower() for t in texts]), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # blocks of about _STEP bytes keep the sums below small
        to = max(at + 1, int(np.searchsorted(start, start[at] + _STEP)))
        lo, hi = int(start[at]), int(end[to - 1])
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE[data[lo:hi]] * _powers(_BASE, hi - lo), out=total[1:])
        s, e = start[at:to] - lo, end[at:to] - lo
        hashes[at:to] = mixed((total[e] - total[s]) * _powers(_BACK, hi - lo + 1)[s])
        at = to
    sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
    first = np.searchsorted(start, np.concatenate(([0], np.cumsum(sizes))))
    return hashes, first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; fewer words, but not none, make one run."""
    if 0 < len(words) < size:
        size = len(words)
    n = len(words) - size + 1
    if n <= 0 or not len(words):
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, size):
        out = mixed(out * _BASE + words[i : i + n])
    return out


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 21) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut record batches so that the texts of a piece hold about ``limit`` bytes, one text at least."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right")))
            yield batch.slice(at, to - at), texts.slice(at, to - at).to_pylist()
            at = to
