"""Benchmark passages in training documents, by a prefix-filtered set join.

The unit is a window: as many consecutive words of a benchmark item as the item allows, up to a
limit. A document contains a window only if it contains all of the window's shingles, so it is enough
to look for the rarest one: shingles are put in order by how common they are in the corpus and each window is
joined on the first. The shingle's place in the window says where in the document the
window would have to begin and end, which bounds it by position and length, and the words there are
then compared with the window's.

Documents are read twice, once to count shingles and once to find them. A bitmap of fixed size keeps
shingles that are in no window out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.loads import HashFilter, shingle_loads
from rankcast.llm.storage import stored
from rankcast.llm.words import LETTERS, hashed_words, shingles, text_blocks

SHINGLE = 3
_HITS = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("left", pa.int64()), ("around", pa.list_(pa.int64()))]))


def _windows(items: DataFrame, loads: np.ndarray, window: int) -> DataFrame:
    """Distinct windows of every item: their words, their rarest shingle and its place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, "text"):
            words, first = hashed_words(texts, LETTERS)
            rows = []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                own = words[first[i] : first[i + 1]]
                if not len(own):
                    continue
                size, runs = min(window, len(own)), shingles(own, SHINGLE)
                load, per = loads[(runs % np.uint64(len(loads))).astype(np.int64)], max(1, size - SHINGLE + 1)
                for at in range(len(own) - size + 1):
                    place = min(range(at, at + per), key=lambda k: (load[k], runs[k]))
                    rows.append((item, own[at : at + size].view(np.int64).tolist(), int(runs[place].view(np.int64)), place - at, min(SHINGLE, size)))
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()))], ["item_id", "window", "shingle", "place", "size"])

    return items.mapInArrow(cut, "item_id string, window array<long>, shingle long, place long, size long").distinct()


def _hits(docs: DataFrame, known: HashFilter, sizes: list[int], window: int) -> DataFrame:
    """Each document's word count and its places that a window's shingle may be at, with the words around."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch, texts in text_blocks(batches, "text"):
            words, first = hashed_words(texts, LETTERS)
            hits: list[list[dict]] = [[] for _ in texts]
            for size in sizes:
                runs = shingles(words, size) if len(words) >= size else np.empty(0, np.uint64)
                for at in np.flatnonzero(known.may_hold(runs)):
                    i = int(np.searchsorted(first, at, side="right")) - 1
                    if at + size <= first[i + 1]:
                        lo, hi = max(first[i], at - window + size), min(first[i + 1], at + window)
                        hits[i].append({"shingle": int(runs[at].view(np.int64)), "at": int(at - first[i]), "left": int(at - lo), "around": words[lo:hi].view(np.int64)})
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(hits, _HITS)], ["doc_id", "n_words", "hits"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(find, f"doc_id {kind}, n_words long, hits array<struct<shingle:long,at:long,left:long,around:array<long>>>")


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Where documents repeat benchmark items word for word.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased. Returns a row for each document with ``n_words`` and ``matches``, an
    array of (item_id as string, start, words): the item's window of ``words`` words begins at word
    ``start``, counted from 0. ``window`` is at least 3.

    Null and empty texts have no words and match nothing; the same holds for items. Items
    with equal texts match each on its own; an item without an id counts as a match with a null id. Rows equal in
    ``doc_id`` and word count are returned once, with the matches of all. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    loads = shingle_loads(docs, "text", LETTERS, SHINGLE)
    windows = stored(_windows(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), loads, window), "benchmark-windows")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    hits = _hits(docs, HashFilter.of(windows, "shingle"), sizes, window)
    found = hits.select("doc_id", "n_words", F.explode_outer("hits").alias("hit")).select("doc_id", "n_words", "hit.*")
    begin, length = F.col("left") - F.col("place") + 1, F.size("window")
    inside = (F.col("left") >= F.col("place")) & (begin - 1 + length <= F.size("around"))
    same = F.when(inside, F.slice("around", F.greatest(begin, F.lit(1)).cast("int"), length) == F.col("window"))
    match = F.when(same, F.struct("item_id", (F.col("at") - F.col("place")).alias("start"), length.alias("words")))
    return found.join(windows, "shingle", "left").groupBy("doc_id", "n_words").agg(F.collect_set(match).alias("matches"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, parts: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Adds to ``benchmark_matches``: ``n_hit``, the words inside any match; ``item_ids``, the items found, sorted; and ``contaminated``,
    whether the hit words are one in ``parts`` or more. Documents without words are not contaminated.
    """
    out = benchmark_matches(docs, items, window)
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1)))
    out = out.withColumn("n_hit", F.size(F.array_distinct(places)).cast("long"))
    out = out.withColumn("item_ids", F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda x: x.isNotNull()))))
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * parts >= F.col("n_words")))
