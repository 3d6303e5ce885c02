"""Quality rules from how well a text compresses.

Repetitive text shrinks far more than prose of its length, random text (keys, encoded files) hardly
at all. How far prose shrinks depends on its length, so the limits do too. Ratios are
taken over the whole text and over chunks of fixed size, which show a long repeated or random stretch
inside an otherwise normal text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rankcast.llm.words import text_blocks

#: Bytes of text up to which a band reaches, least and greatest ratio of raw to compressed bytes. Each least ratio lies between those of
#: random base64 words and of prose. Under 200 bytes the two overlap, so only the greatest ratio and the word rules act there.
BANDS = ((200, 0.0, 2.4), (300, 1.16, 3.2), (400, 1.27, 3.2), (500, 1.32, 3.2), (700, 1.36, 3.2), (1_000, 1.44, 3.2), (4_000, 1.35, 4.2), (16_000, 1.5, 4.8), (float("inf"), 1.6, 5.5))
CHUNK = 4_096
#: A text is rejected when more than this part of its chunks is outside their limits.
BAD_CHUNKS = 0.3
LEVEL = 3
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words inside repeated 5-word runs of a UTF-8 text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    runs = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        seen, end = Counter(runs), 0
        for i, run in enumerate(runs):
            if seen[run] > 1:
                repeated += i + 5 - max(i, end)
                end = i + 5
    return len(words), len(b"".join(words).decode("utf-8", "replace")), len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated


def _limits(size: int) -> tuple[float, float]:
    return next((least, most) for upto, least, most in BANDS if size < upto)


def compression_verdict(text: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Ratio of the whole text, part of its chunks outside their limits, and whether it passes. Empty texts don't."""
    if not text:
        return 0.0, 0.0, False
    least, most = _limits(len(text))
    ratio = len(text) / len(packer.compress(text))
    chunks = [text[i : i + CHUNK] for i in range(0, len(text), CHUNK)]
    bad = 0
    if len(chunks) > 1:
        for chunk in chunks:
            low, high = _limits(len(chunk))
            bad += not low <= len(chunk) / len(packer.compress(chunk)) <= high
    return ratio, bad / len(chunks), least <= ratio <= most and bad <= BAD_CHUNKS * len(chunks)


def _judged(texts: list[bytes | None], min_words: int, max_repeated: int) -> list[tuple]:
    packer, rows = zstandard.ZstdCompressor(level=LEVEL), []
    for text in texts:
        stats, (ratio, bad, fits) = word_statistics(text or b""), compression_verdict(text or b"", packer)
        failed = stats[0] < min_words or 100 * stats[4] > max_repeated * stats[0]
        rows.append((*stats, ratio, bad, failed, fits and not failed))
    return rows


def passing_documents(docs: DataFrame, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_rules`` keeps, in one pass without a shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "text"):
            yield batch.filter(pa.array([r[-1] for r in _judged(texts, min_words, max_repeated)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_rules(docs: DataFrame, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``) by word rules and compression bands.

    Returns ``doc_id``, the five word statistics, ``ratio``, ``bad_chunks``, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated`` % of them in repeated runs) and ``kept``: not failed and within the bands.
    Null and empty texts have no words and are not kept. There is one row for each row of ``docs``, repeated ones too. Other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "text"):
            rows = _judged(texts, min_words, max_repeated)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(x) for x in zip(*rows))], ["doc_id", *_COLUMNS, "ratio", "bad_chunks", "base_failed", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    counts = ", ".join(f"{c} long" for c in _COLUMNS)
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {counts}, ratio double, bad_chunks double, base_failed boolean, kept boolean")
