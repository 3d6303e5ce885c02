"""Probability of texts under a subword lattice that knows the words of a corpus.

A word can be cut into the pieces of a tokenizer's vocabulary in many ways. Its probability under the lattice is the
sum over all of them, found by a forward recursion in log space. Words longer than ``STRETCH`` bytes are cut into stretches first. The vocabulary's own scores start the lattice; they are
then weighed by how often each piece is expected in the corpus's distinct words. Whole words seen in the corpus are arcs of their own:
``(count - D) / N`` plus the mass held back for new words times the lattice's probability.

Each distinct word is scored once for the whole corpus. Frequent words (more than one token in ``FREQUENT``, so fewer than that
many) are broadcast; the others are joined.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.loads import summed_arrays
from rankcast.llm.storage import stored
from rankcast.llm.words import mixed, text_blocks

END = b"\n"  # stands for the end of a text; no word holds a line break
DISCOUNT = 0.6
FREQUENT = 1 << 21
STRETCH = 96  # bytes of a word that are read at once
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64))


def stretches(word: bytes) -> list[bytes]:
    """``word`` in parts of ``STRETCH`` bytes or up to three fewer, as no UTF-8 character is cut."""
    parts, at = [], 0
    while len(word) - at > STRETCH:
        to = at + STRETCH
        while to > at + STRETCH - 3 and word[to] & 0xC0 == 0x80:
            to -= 1
        parts.append(word[at:to])
        at = to
    return [*parts, word[at:]]


class Lattice:
    """Pieces with natural log probabilities; every single byte is a piece, so each word has a path."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.pieces, self.scores = pieces, np.asarray(scores, float)
        begun: dict[int, int] = {}  # the piece with the hash, -1 for the mere beginning of one
        for i, piece in enumerate(pieces):
            h = 0
            for b in piece:
                h = (h * int(_STEP) + int(_BYTE[b])) & 0xFFFFFFFFFFFFFFFF
                begun.setdefault(h, -1)
            begun[h] = i
        hashes = np.array(list(begun), np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.at = hashes[order], np.array(list(begun.values()))[order]

    def _arcs(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Arcs of equally long words, by their beginning: (from, to, rows that have the arc, its piece)."""
        for i in range(words.shape[1]):
            h, rows = np.zeros(len(words), np.uint64), np.arange(len(words))
            for j in range(i + 1, words.shape[1] + 1):
                h = h * _STEP + _BYTE[words[rows, j - 1]]
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                on = self.hashes[at] == h  # rows where a piece may still end
                h, rows, at = h[on], rows[on], self.at[at[on]]
                if not len(rows):
                    break
                whole = at >= 0
                if whole.any():
                    yield i, j, rows[whole], at[whole]

    def forward(self, words: np.ndarray, expected: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each row of ``words`` (bytes), summed over all segmentations.

        Adds the number of times each piece is expected in them to ``expected``."""
        m, n = words.shape
        total = np.full((n + 1, m), -np.inf)
        total[0] = 0
        arcs = []
        for i, j, rows, at in self._arcs(words):
            total[j, rows] = np.logaddexp(total[j, rows], total[i, rows] + self.scores[at])
            arcs += [(i, j, rows, at)] if expected is not None else []
        if expected is not None:
            rest = np.full((n + 1, m), -np.inf)
            rest[n] = 0
            for i, j, rows, at in reversed(arcs):
                onward = rest[j, rows] + self.scores[at]
                expected += np.bincount(at, np.exp(total[i, rows] + onward - total[n, rows]), len(expected))
                rest[i, rows] = np.logaddexp(rest[i, rows], onward)
        return total[n]

    def words(self, words: list[bytes], expected: np.ndarray | None = None) -> np.ndarray:
        """``forward`` for words of any lengths; a space before each stands for the beginning of a word.

        Writing without spaces makes words of many thousand bytes. Every segmentation is cut between their ``stretches``, so all
        stretches of all words are read side by side."""
        parts = [[b" " + word] if len(word) < STRETCH else stretches(b" " + word) for word in words]
        owner, flat = np.repeat(np.arange(len(words)), [len(p) for p in parts]), [part for p in parts for part in p]
        out, sizes = np.zeros(len(flat)), np.array([len(part) for part in flat], np.int64)
        for n in np.unique(sizes):
            rows = np.flatnonzero(sizes == n)
            for at in range(0, len(rows), 1 << 14):  # bounds the memory that the arcs take
                own = rows[at : at + (1 << 14)]
                out[own] = self.forward(np.frombuffer(b"".join(flat[i] for i in own), np.uint8).reshape(len(own), n), expected)
        return np.bincount(owner, out, len(words))


def vocabulary_lattice(model_file: str) -> Lattice:
    """A lattice from a SentencePiece model: A-Z lower-cased pieces, with the space mark as a space.

    Scores of a unigram model are used as they are. A BPE model scores pieces by their rank only, which is turned into the
    frequency that Zipf's law expects at that rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = np.array([model.get_score(i) for i in ids])
    ranked = bool((scores == np.round(scores)).all())
    found: dict[bytes, float] = {bytes([b]): np.exp(-16.0) for b in range(256)}
    for i, score in zip(ids, scores):
        if score > -1e8:
            piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
            found[piece] = found.get(piece, 0.0) + (0.1 / (10 - score) if ranked else np.exp(score))
    p = np.array(list(found.values()))
    return Lattice(list(found), np.log(p / p.sum()))


def _counted(docs: DataFrame) -> DataFrame:
    """Every distinct word with its count in rows that are not held out, 0 for words found only in those that are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch, texts in text_blocks(batches, "text"):
            for text, held in zip(texts, batch.column("held_out").to_pylist()):
                words = (text or b"").lower().split() + [END]
                counts.update(dict.fromkeys(words, 0) if held else words)
            if len(counts) > 500_000:
                yield out()
                counts.clear()
        yield out()

    return docs.select("text", "held_out").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _adapted(lattice: Lattice, words: DataFrame, rounds: int = 2) -> Lattice:
    """The same pieces, weighed by their expected number in the distinct ``words``, ``rounds`` times over."""
    for _ in range(rounds):
        lattice = _weighed(lattice, words)
    return lattice


def _weighed(lattice: Lattice, words: DataFrame) -> Lattice:

    def expect(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        expected = np.zeros(len(lattice.pieces))
        for batch in batches:
            lattice.words(batch.column("word").to_pylist(), expected)
        return expected

    expected = summed_arrays(words.select("word"), expect, len(lattice.pieces), np.float64)
    weights = expected + np.exp(lattice.scores)
    return Lattice(lattice.pieces, np.log(weights / weights.sum()))


def _scored(words: DataFrame, lattice: Lattice, tokens: int, distinct: int) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            held_back = np.log(DISCOUNT * distinct + 1) + lattice.words(words)  # stays a logarithm, as long words are less likely than floats can say
            held_back[[w == END for w in words]] = np.log(0.5)
            counted = np.log(np.maximum(n - DISCOUNT, 0), out=np.full(len(n), -np.inf), where=n > DISCOUNT)
            p = np.logaddexp(counted, held_back) - np.log(tokens + 1)
            base = np.log10((n + 0.1) / (tokens + 0.1 * (distinct + 1)))
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(base), pa.array(p / np.log(10))], ["word", "n", "base", "score"])

    return words.mapInArrow(score, "word binary, n long, base double, score double")


def text_probabilities(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``held_out``).

    Words are split at ASCII white space, with A-Z lower-cased; each text ends with one end token. The model learns from the rows whose ``held_out`` is
    false. ``model_file`` is a SentencePiece model and defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and ``score``. Null
    texts count as empty: they have the end token only. Repeated rows are each scored. With nothing to learn from, words get the lattice's probability.
    """
    lattice = vocabulary_lattice(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    words = stored(_counted(docs), "corpus-words")
    tokens, distinct = words.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scored = stored(_scored(words, _adapted(lattice, words.filter("n > 0")), tokens, distinct), "word-scores")
    often = scored.filter(F.col("n") > tokens // FREQUENT).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast([c.to_pylist() for c in often.columns])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: (n > 0, b, s) for w, n, b, s in zip(*shared.value)}
        row = TaskContext.get().partitionId() << 40
        for batch, texts in text_blocks(batches, "text"):
            rows = []
            for text in texts:
                words = (text or b"").lower().split() + [END]
                seen, base, score, rare = 0, 0.0, 0.0, []
                for word, k in Counter(words).items():
                    if (of := known.get(word)) is None:
                        rare.append({"word": word, "k": k})
                    else:
                        seen, base, score = seen + of[0] * k, base + of[1] * k, score + of[2] * k
                rows.append((row, len(words), seen, base, score, rare))
                row += 1
            columns = [pa.array(x) for x in list(zip(*rows))[:-1]] + [pa.array([r[-1] for r in rows], pa.list_(pa.struct([("word", pa.binary()), ("k", pa.int64())])))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *columns], ["doc_id", "held_out", "row", "n_tokens", "seen", "base", "score", "rare"])

    kind = dict(docs.dtypes)["doc_id"]
    sums = docs.mapInArrow(add, f"doc_id {kind}, held_out boolean, row long, n_tokens long, seen long, base double, score double, rare array<struct<word:binary,k:long>>")
    sums = stored(sums, "text-sums")
    rest = sums.select("row", F.inline("rare")).join(scored.withColumnRenamed("score", "own"), "word")
    rest = rest.groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("k")).otherwise(0)).alias("seen_2"), F.sum(F.col("base") * F.col("k")).alias("base_2"), F.sum(F.col("own") * F.col("k")).alias("score_2"))
    plus = lambda a: F.col(a) + F.coalesce(f"{a}_2", F.lit(0))
    return sums.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("seen").alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"), plus("base").alias("base_score"), plus("score").alias("score")
    )
