"""Text quality by a linear classifier on n-grams weighted by naive Bayes.

A text is the set of its byte trigrams, plus marks for how much of it repeats earlier word runs. Each n-gram's indicator is scaled by the log of how
much more often good texts have it than bad ones. A linear model with hinge loss is fitted to these vectors by dual coordinate
descent, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.words import SPACED, hashed_words, shingles, text_blocks

SIZE = 1 << 18
#: Labelled rows to fit on at most, drawn by a hash of their id.
FIT_ROWS = 12_000
_MARKS = 16


def ngram_indicators(texts: list[bytes | None]) -> list[np.ndarray]:
    """Places of each text's n-grams in a vector of ``SIZE``. The first ``_MARKS`` places stand for the part of repeated 3-word runs."""
    words, first = hashed_words(texts, SPACED)
    out = []
    for i, text in enumerate(texts):
        data = np.frombuffer(b" " + (text or b"") + b" ", np.uint8).astype(np.uint32)
        grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
        flags = np.zeros(SIZE, bool)
        flags[_MARKS + (grams * np.uint32(2654435761) >> np.uint32(8)) % (SIZE - _MARKS)] = True
        runs = shingles(words[first[i] : first[i + 1]], 3)
        repeated = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0.0
        flags[: 1 + int(repeated * (_MARKS - 1))] = True
        out.append(np.flatnonzero(flags).astype(np.int32))
    return out


def fit_margin(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 8, seed: int = 5) -> tuple[np.ndarray, float, float]:
    """Weights of the n-grams and the slope and offset that turn a text's margin into a log odds.

    ``rows`` are ``ngram_indicators``, ``good`` their labels (booleans, both present).
    """
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, good) if y == k]), minlength=SIZE) + 1.0 for k in (False, True)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / max(1e-9, np.linalg.norm(ratio[r])) for r in rows]
    y, weights, dual = np.where(good, 1.0, -1.0), np.zeros(SIZE), np.zeros(len(rows))
    limit = np.where(good, cost, cost * good.sum() / max(1, (~good).sum()))  # both labels weigh the same
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            slope = y[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope, 0.0), limit[i])  # vectors have length 1
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * y[i] * values[i]
                dual[i] = new
    margin = np.array([weights[r] @ v for r, v in zip(rows, values)])
    a, b = 2.0, 0.0
    for _ in range(30):  # Newton steps of a logistic regression on the margin
        p = 1 / (1 + np.exp(-(a * margin + b)))
        g, w = good - p, p * (1 - p) + 1e-9
        h = np.array([[w @ margin**2 + 1e-2, w @ margin], [w @ margin, w.sum() + 1e-2]])
        step = np.linalg.solve(h, [g @ margin - 1e-2 * a, g.sum() - 1e-2 * b])
        a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -2, 2))
    return np.stack([ratio, weights]), a, b


def quality_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) from 0 to 1, higher for better text.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad) of the rows to learn from; ``fit_rows`` of them are used at most. Returns
    ``doc_id`` and ``score`` for each row. Null and empty texts are scored by their lack of n-grams. Null labels and labels of absent documents are ignored. If
    the labels are all alike or absent, every score is their mean, or 0.5.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    drawn = labels.filter("doc_id is not null and label is not null").select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(fit_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "text"):
            yield pa.record_batch([batch.column("label").cast(pa.int32()), pa.array([x.tobytes() for x in ngram_indicators(texts)], pa.binary())], ["label", "own"])

    # fit_rows bounds the broadcast side
    found = docs.join(F.broadcast(drawn), "doc_id").select("label", "text").mapInArrow(read, "label int, own binary").toArrow()
    good = found.column("label").to_numpy() == 1
    if len(good) and 0 < good.sum() < len(good):
        model = fit_margin([np.frombuffer(x, np.int32) for x in found.column("own").to_pylist()], good)
    else:
        model = (np.zeros((2, SIZE)), 0.0, float(np.log((good.sum() + 1e-3) / (len(good) - good.sum() + 1e-3))))
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ratio, weights), a, b = shared.value
        for batch, texts in text_blocks(batches, "text"):
            margins = [weights[r] @ ratio[r] / max(1e-9, np.linalg.norm(ratio[r])) for r in ngram_indicators(texts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-(a * np.array(margins) + b))))], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
