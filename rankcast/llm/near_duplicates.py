"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

The join finds every link between documents whose shingle sets overlap by the threshold, without
comparing all pairs:

1. Documents with equal sets fold into one representative.
2. A few minimum hashes of each set propose one partner each, the smallest id with the same
   value, then others drawn at random. Links that hold fold large groups of near copies, so that
   their members need not be compared with each other later.
3. Two sets that reach the threshold share a shingle among the rarest of each. Documents meet in
   tiles named by such a shingle and a band of set sizes, unless all documents of the tile
   are in one group already. Shingles are put in order by how common they are in the corpus, so that
   passages found in many documents do not make large tiles. Families of similar documents still do;
   their tiles are cut into blocks of bounded size, which compare signatures without making a row for each pair.
4. Hashed bitmap signatures bound the overlap of a pair from above by the bits in which they
   differ. Pairs within the bound have their sets intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.components import components
from rankcast.llm.loads import HashFilter, shingle_loads
from rankcast.llm.storage import checkpointed, stored
from rankcast.llm.words import SPACED, hashed_words, mixed, shingles, text_blocks

_PROFILE = "doc_id long, n_shingles long, digest binary, least array<long>, rare array<long>, bits array<long>"
_LONGS = pa.list_(pa.int64())
#: Tiles with more documents than this are compared in blocks. Both ways find the same links.
_LARGE_TILE = 64
#: About how many longs of signatures one side of a block holds; each document counts for 64 more.
_BLOCK = 1 << 17


def signature(own: np.ndarray) -> np.ndarray:
    """Parity bitmap of a set: each member flips one bit. It has about one bit a member, in 64 to 2^20 bits.

    Two bitmaps of one width differ in no more bits than their sets differ in members.
    """
    width = 1 << min(20, max(6, int(len(own)).bit_length()))
    flips = np.bincount((own >> np.uint64(40)).astype(np.int64) % width, minlength=width) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def _profiles(docs: DataFrame, size: int, percent: int, keys: int) -> DataFrame:
    loads = shingle_loads(docs, "text", SPACED, size)
    shared = docs.sparkSession.sparkContext.broadcast(loads)
    seeds = mixed(np.arange(1, keys + 1, dtype=np.uint64))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = shared.value
        for batch, texts in text_blocks(batches, "text"):
            words, first = hashed_words(texts, SPACED)
            rows = []
            for i in range(len(texts)):
                own = np.unique(shingles(words[first[i] : first[i + 1]], size))
                n = len(own)
                if not n:
                    rows.append((0, None, [], [], []))
                    continue
                order = np.lexsort((own, load[(own % np.uint64(len(load))).astype(np.int64)]))
                rare = own[order[: n - (n * percent + 99) // 100 + 1]]
                least = [mixed(own ^ s).min() for s in seeds]
                rows.append((n, blake2b(own.tobytes(), digest_size=16).digest(), np.array(least).view(np.int64), rare.view(np.int64), signature(own)))
            n, digest, least, rare, bits = zip(*rows)
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(least, _LONGS), pa.array(rare, _LONGS), pa.array(bits, _LONGS)],
                ["doc_id", "n_shingles", "digest", "least", "rare", "bits"],
            )

    return docs.mapInArrow(profile, _PROFILE)


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Sets of the documents in ``ids``, and of a few others. Texts are not shuffled to find them."""
    shared = docs.sparkSession.sparkContext.broadcast(HashFilter.of(ids, "doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (b.filter(pa.array(shared.value.may_hold(b.column("doc_id").to_numpy(zero_copy_only=False)))) for b in batches)
        for batch, texts in text_blocks(named, "text"):
            words, first = hashed_words(texts, SPACED)
            own = [np.unique(shingles(words[first[i] : first[i + 1]], size)).view(np.int64) for i in range(len(texts))]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(own, _LONGS)], ["doc_id", "own"])

    return docs.filter("doc_id is not null").mapInArrow(sets, "doc_id long, own array<long>")


def _possible(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sizes and signatures leave room for the threshold."""
    for c in "ab":
        pairs = pairs.join(profiles.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")), c)
    first = F.size("bits_a") <= F.size("bits_b")
    short, long = F.when(first, F.col("bits_a")).otherwise(F.col("bits_b")), F.when(first, F.col("bits_b")).otherwise(F.col("bits_a"))
    half = F.size(short)  # sets of similar size have signatures of one width or of twice the width
    folded = F.when(F.size(long) == half, long).otherwise(F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda x, y: x.bitwiseXOR(y)))
    differ = F.aggregate(F.zip_with(short, folded, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    # |a| + |b| - 2 overlap = members in one set only; the threshold allows (100 - p) / (100 + p) of |a| + |b|
    return pairs.filter(sizes).filter(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b")


def _verified(pairs: DataFrame, profiles: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets reach the threshold, by intersecting the sets."""
    pairs = checkpointed(_possible(pairs, profiles, percent))
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    a, b = (sets.select(F.col("doc_id").alias(c), F.col("own").alias(f"own_{c}")) for c in "ab")
    n = lambda own: F.size(own).cast("long")
    # 100 overlap >= p (|a| + |b| - overlap)
    linked = n(F.array_intersect("own_a", "own_b")) * (100 + percent) >= (n("own_a") + n("own_b")) * percent
    return checkpointed(pairs.join(b, "b").join(a, "a").filter(linked).select("a", "b"))


def _block_pairs(block: pa.Table, percent: int) -> pa.Table:
    """Pairs of a smaller and a larger document of the block whose sizes, groups and signatures allow a link."""
    block = block.combine_chunks()
    ids, sizes, groups = (block.column(c).to_numpy() for c in ("doc_id", "n_shingles", "component"))
    smaller, larger = (np.flatnonzero(block.column(c).to_numpy(zero_copy_only=False)) for c in ("smaller", "larger"))
    bits = block.column("bits").combine_chunks()
    width, values = bits.value_lengths().to_numpy(), bits.flatten().to_numpy().view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    start = np.cumsum(width) - width
    sides = []
    for w in np.unique(width[smaller]):  # signatures of one width form a matrix
        rows = smaller[width[smaller] == w]
        sides.append((int(w), rows, values[start[rows][:, None] + np.arange(w)]))
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i in larger:
        own = values[start[i] : start[i] + width[i]]
        for w, rows, matrix in sides:
            half = min(w, len(own))
            near = (groups[rows] != groups[i]) & (sizes[i] * percent <= sizes[rows] * 100)
            near &= (sizes[rows] < sizes[i]) | ((sizes[rows] == sizes[i]) & (ids[rows] < ids[i]))
            rows = rows[near]
            if len(rows):
                folded = np.bitwise_xor.reduce(matrix[near].reshape(len(rows), -1, half), axis=1)
                differ = np.bitwise_count(folded ^ np.bitwise_xor.reduce(own.reshape(-1, half), axis=0)).sum(axis=1, dtype=np.int64)
                rows = rows[differ * (100 + percent) <= (sizes[rows] + sizes[i]) * (100 - percent)]
                a.append(ids[rows])
                b.append(np.full(len(rows), ids[i]))
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _large_tile_pairs(own: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs within large tiles. Each side of a tile is dealt over its blocks, and each block of one side meets each of the other."""
    rows = own.join(profiles.select("doc_id", "bits"), "doc_id")
    rows = rows.withColumn("tile", F.explode(F.array("band", F.col("band") + 1))).withColumn("larger", F.col("tile") == F.col("band"))
    weight = F.ceil(F.sum(F.size("bits") + 64) / _BLOCK).cast("int")
    blocks = rows.groupBy("shingle", "tile").agg(weight.alias("n"), F.max("larger").alias("both")).filter("both").drop("both")
    rows = rows.join(blocks, ["shingle", "tile"]).withColumn("own", F.pmod(F.xxhash64("doc_id"), "n").cast("int"))
    every = F.sequence(F.lit(0), F.col("n") - 1)
    cells = F.transform(every, lambda k: F.struct(F.col("own").alias("x"), k.alias("y"), F.lit(True).alias("smaller"), (F.col("larger") & (k == F.col("own"))).alias("larger")))
    others = F.transform(F.filter(every, lambda k: F.col("larger") & (k != F.col("own"))), lambda k: F.struct(k.alias("x"), F.col("own").alias("y"), F.lit(False).alias("smaller"), F.lit(True).alias("larger")))
    rows = rows.withColumn("cell", F.explode(F.concat(cells, others))).select("shingle", "tile", "cell.*", "doc_id", "n_shingles", "component", "bits")
    return rows.groupBy("shingle", "tile", "x", "y").applyInArrow(lambda block: _block_pairs(block, percent), "a long, b long")


def _candidates(profiles: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of representatives of different groups that share a tile and whose signatures allow a link."""
    own = profiles.select("doc_id", "n_shingles", "rare").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rows = own.select("doc_id", "n_shingles", "component", F.explode("rare").alias("shingle"))
    # One shuffle brings the documents of each shingle together; those of a single group are left out as they are read.
    tile, around = Window.partitionBy("shingle"), {"lo": F.min("component"), "hi": F.max("component"), "n": F.count("*")}
    rows = rows.select("*", *[value.over(tile).alias(name) for name, value in around.items()]).filter("lo < hi").drop("lo", "hi")
    every = stored(rows.withColumn("band", F.floor(F.log(F.col("n_shingles") + 0.0) / F.log(F.lit(100.5 / percent)))), "tiles")
    own = every.filter(F.col("n") <= _LARGE_TILE)
    a = own.select("shingle", F.explode(F.array("band", F.col("band") + 1)).alias("band"), F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("component").alias("c_a"))
    b = own.select("shingle", "band", F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("component").alias("c_b"))
    fits = (F.col("c_a") != F.col("c_b")) & (F.struct("n_a", "a") < F.struct("n_b", "b")) & (F.col("n_b") * percent <= F.col("n_a") * 100)
    pairs = a.join(b, ["shingle", "band"]).filter(fits).select("a", "b")
    return pairs.union(_large_tile_pairs(every.filter(F.col("n") > _LARGE_TILE).drop("n"), profiles, percent)).distinct()


def _grouped(links: DataFrame) -> DataFrame:
    return checkpointed(components(links).withColumnsRenamed({"node": "doc_id"}))


def _other_partners(proposed: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs for groups that share a minimum hash but are not linked yet: one member of each with one document drawn from all that have the hash.

    The draw mostly falls on the largest group, and on another of its members for each hash."""
    own = proposed.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    drawn = F.min(F.struct(F.xxhash64("doc_id", "pos"), "doc_id", "component"))
    members = own.groupBy("pos", "col", "component").agg(drawn.alias("one"))
    heads = members.groupBy("pos", "col").agg(F.min("one").alias("head"), F.count("*").alias("n")).filter("n > 1")
    both = members.join(heads, ["pos", "col"]).filter("component <> head.component")
    return both.select(F.least("one.doc_id", "head.doc_id").alias("a"), F.greatest("one.doc_id", "head.doc_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, keys: int = 6) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` (long) and ``text``. The set of a document holds its distinct runs of
    ``size`` words (A-Z lower-cased, split at ASCII white space); a shorter text is one run. Two
    documents are linked when their intersection is at least ``percent`` % of their union, and a
    group is what links connect. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` of the group.

    A text that is null or has no words has an empty set and is linked with nothing. Rows that
    share a ``doc_id`` are one node: they get one component. A row without ``doc_id`` gets
    no component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stored(_profiles(docs, size, percent, keys), "shingle-profiles")
    full = every.filter("doc_id is not null and n_shingles > 0")
    copies = full.groupBy("digest").agg(F.min("doc_id").alias("a")).join(full.select("digest", "doc_id"), "digest").select("a", F.col("doc_id").alias("b"))
    copies = checkpointed(copies.filter("a < b"))
    # Every later step reads these sets, so copies are sorted out once.
    firsts = stored(full.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti").drop("digest"), "distinct-profiles")

    proposed = firsts.select("doc_id", F.posexplode("least"))
    centres = proposed.groupBy("pos", "col").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    stars = proposed.join(centres, ["pos", "col"]).filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    groups = _grouped(_verified(stars, firsts, docs, size, percent))
    links = _verified(_other_partners(proposed, groups), firsts, docs, size, percent)
    groups = _grouped(groups.select(F.col("component").alias("a"), F.col("doc_id").alias("b")).union(links))

    more = _verified(_candidates(firsts, groups, percent), firsts, docs, size, percent)
    known = groups.select(F.col("component").alias("a"), F.col("doc_id").alias("b"))
    found = components(known.union(more).union(copies)).withColumnsRenamed({"node": "doc_id", "component": "component_id"})
    return every.select("doc_id", "n_shingles").join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
