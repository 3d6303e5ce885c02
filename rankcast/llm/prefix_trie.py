"""The prefixes that conversations share, found with a z-fast trie that is built in batches.

A trie of whole conversations would have a node for every turn. The compacted trie keeps only nodes where conversations end or part;
all turns between two of them form an edge. Each node can be found in a table by its handle: the hash of the prefix whose length is the
most often halvable number among the lengths on the node's edge. With these handles a fat binary search finds the
edge on which a conversation leaves the trie in as many lookups as its length has bits.

Conversations are searched all at once. Those that leave the trie at one place with the same next turn would share a new edge, so the longest of them is
added and the others are searched again in the next batch. In the end, edges are expanded into one row for each prefix.

Prefixes are compared by 128-bit hashes that are continued from turn to turn. A conversation may hold a large part of all turns: turns are
spread by range, and hashes are carried on from one range to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.storage import checkpointed, stored

_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in _BASES)
_TURNS = "conv_id bigint, depth bigint, a bigint, b bigint, bytes bigint, total bigint, part int"
_ROOT = "struct(0L as depth, 0L as a, 0L as b)"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number sorted turns (``conv_id``, ``a``, ``b``, ``bytes``) within their conversation and turn their hashes into hashes of the prefixes up to them."""
    part, last, depth, size, hashes = TaskContext.get().partitionId(), None, 0, 0, [0, 0]
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        conv = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        own = np.repeat(starts, np.diff(np.append(starts, n)))
        at = np.arange(n)
        depths = at - own + 1
        goes_on = own == 0 if conv[0] == last else np.zeros(n, bool)
        out = []
        for i, name in enumerate("ab"):
            h = batch.column(name).to_numpy().view(np.uint64)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _powers(_INVERSES[i], n), dtype=np.uint64)])
            power = _powers(_BASES[i], n + 1)
            chain = (total[at + 1] - total[own]) * power[at]
            chain[goes_on] += np.uint64(hashes[i]) * power[depths[goes_on]]
            hashes[i] = int(chain[-1])
            out.append(chain.view(np.int64))
        summed = np.concatenate([[0], np.cumsum(batch.column("bytes").to_numpy())])
        sizes = summed[at + 1] - summed[own]
        sizes[goes_on] += size
        depths[goes_on] += depth
        last, depth, size = conv[-1], int(depths[-1]), int(sizes[-1])
        columns = [batch.column("conv_id"), pa.array(depths), *map(pa.array, out), batch.column("bytes"), pa.array(sizes), pa.array(np.full(n, part, np.int32))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "a", "b", "bytes", "total", "part"])


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """One row for each prefix of each conversation: ``conv_id``, ``depth`` (its number of turns), the hashes ``a`` and ``b``, ``bytes`` of its last text and ``total`` bytes.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order of ``turn``, null first; equal ones in an order that depends on
    their content only. A null role or text counts as empty. Rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    order, parts = ["conv_id", "turn", "a", "b"], int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = narrow.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranges = stored(ranges.select("conv_id", "a", "b", "bytes").mapInArrow(_chained, _TURNS), "conversation-prefixes")

    ends = ranges.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "depth", "a", "b", "total")).alias("last")).orderBy("part")
    carried, before = {}, None
    for row in ends.collect():  # one row for each range
        end = row["last"]
        if before is not None and before[0] == row["first"]:
            carried[row["part"]] = before
            if end["conv_id"] == before[0]:
                chain = [(end[i + 2] + before[i + 2] * pow(_BASES[i], end["depth"], 1 << 64)) % (1 << 64) for i in (0, 1)]
                end = (end["conv_id"], end["depth"] + before[1], *chain, end["total"] + before[4])
        before = tuple(end)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name).to_numpy().copy() for name in ("conv_id", "depth", "a", "b", "bytes", "total", "part")}
            for part in np.unique(columns["part"]):
                if part in carried:
                    conv, depth, *chain, size = carried[part]
                    rows = (columns["part"] == part) & (columns["conv_id"] == conv)
                    for i, name in enumerate("ab"):
                        power = np.power(np.uint64(_BASES[i]), columns["depth"][rows].astype(np.uint64))
                        columns[name].view(np.uint64)[rows] += np.uint64(chain[i] % (1 << 64)) * power
                    columns["depth"][rows] += depth
                    columns["total"][rows] += size
            yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    return (ranges.mapInArrow(carry, _TURNS) if carried else ranges).drop("part")


@dataclass(frozen=True)
class Conversations:
    """``members`` (``conv_id``, ``key``), the distinct ``sequences`` (``key``, ``seq``, ``copies``), and ``prefixes`` of each sequence (``seq``, ``depth``, ``key``, ``bytes``, ``total``).

    A key is the length and hash of a prefix. ``seq`` is the smallest conversation with that sequence of turns.
    """

    members: DataFrame
    sequences: DataFrame
    prefixes: DataFrame


def distinct_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Conversations:
    """Put equal conversations together. ``conversations`` may name more, in ``conv_id``, that have no turns."""
    prefixes = prefix_hashes(turns)
    key = F.struct("depth", "a", "b")
    members = prefixes.groupBy("conv_id").agg(F.max(key).alias("key"))
    if conversations is not None:
        empty = conversations.select(F.col("conv_id").cast("long"), F.expr(_ROOT).alias("key")).filter("conv_id is not null")
        members = members.union(empty).groupBy("conv_id").agg(F.max("key").alias("key"))
    members = stored(members, "conversation-keys")
    sequences = stored(members.groupBy("key").agg(F.min("conv_id").alias("seq"), F.count("*").alias("copies")), "distinct-conversations")
    own = prefixes.join(sequences.select(F.col("seq").alias("conv_id")), "conv_id", "left_semi")
    return Conversations(members, sequences, stored(own.select(F.col("conv_id").alias("seq"), "depth", key.alias("key"), "bytes", "total"), "distinct-prefixes"))


def fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that can be halved most often."""
    return F.expr(f"{high} & shiftleft(-1L, cast(floor(log2({low} ^ {high})) as int))")


def _looked_up(rows: DataFrame, prefixes: DataFrame, seq: str, depth: Column, name: str) -> DataFrame:
    """Add ``name``, the key of the first ``depth`` turns of ``seq``; null where it has fewer."""
    found = prefixes.select(F.col("seq").alias("_seq"), F.col("depth").alias("_depth"), F.col("key").alias(name))
    return rows.withColumn("_at", depth).join(found, (F.col(seq) == F.col("_seq")) & (F.col("_at") == F.col("_depth")), "left").drop("_at", "_seq", "_depth")


def _nearest_nodes(waiting: DataFrame, nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Fat binary search: add ``node``, the deepest node whose handle begins the conversation ``seq`` of ``length`` turns; null for the root."""
    handles = nodes.select(F.col("handle").alias("_handle"), F.col("node").alias("_node"))
    state = waiting.withColumns({"low": F.lit(0).cast("long"), "high": F.col("length"), "node": F.lit(None).cast(nodes.schema["node"].dataType)})
    done, open_ = [], state
    while True:
        probe = _looked_up(open_, prefixes, "seq", fattest("low", "high"), "probe")
        hit = probe.join(handles, F.col("probe") == F.col("_handle"), "left")
        found = F.col("_node").isNotNull()
        moved = checkpointed(hit.select(
            *waiting.columns, F.when(found, F.col("_node.depth")).otherwise(F.col("low")).alias("low"),
            F.when(found, F.col("high")).otherwise(F.col("probe.depth") - 1).alias("high"), F.coalesce("_node", "node").alias("node"),
        ))
        done.append(moved.filter("low >= high").select(*waiting.columns, "node"))
        open_ = moved.filter("low < high")
        if open_.isEmpty():
            break
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def _exits(waiting: DataFrame, nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Where each conversation leaves the trie: ``seq``, ``length``, ``full`` (its key), ``left`` (key of the shared prefix), ``following`` (one turn more) and ``edge`` (the node below, if it leaves within an edge)."""
    near = _looked_up(_nearest_nodes(waiting, nodes, prefixes), prefixes, "seq", F.col("node.depth"), "own")
    # A handle that fits does not mean that the whole edge does. If it does not, the conversation leaves on this edge, else below the node.
    whole = F.col("node").isNull() | F.coalesce(F.col("own") == F.col("node"), F.lit(False))
    near = near.withColumns({"whole": whole, "top": F.when(whole, F.coalesce("node", F.expr(_ROOT)))}).drop("own")
    near = _looked_up(near, prefixes, "seq", F.col("top.depth") + 1, "name")
    by_name = nodes.select(F.col("name").alias("_name"), F.col("node").alias("_below"))
    near = near.join(by_name, F.col("name") == F.col("_name"), "left").withColumn("edge", F.when(F.col("whole"), F.col("_below")).otherwise(F.col("node"))).select(*waiting.columns, "top", "edge")
    near = near.join(nodes.select(F.col("node").alias("edge"), "rep", F.col("up").alias("_up")), "edge", "left").withColumn("top", F.coalesce("top", "_up")).drop("_up")
    near = checkpointed(near)
    inside = near.filter("edge is not null").select("seq", "rep", F.col("top.depth").alias("_from"), F.col("edge.depth").alias("_to"))
    turns = inside.join(prefixes, "seq").filter("depth > _from and depth <= _to").select("seq", "rep", "depth", "key")
    shared = turns.join(prefixes.select(F.col("seq").alias("rep"), "depth", "key"), ["rep", "depth", "key"], "left_semi").groupBy("seq").agg(F.max("key").alias("shared"))
    out = near.join(shared, "seq", "left").withColumn("left", F.coalesce("shared", "top"))
    out = out.withColumn("edge", F.when(F.col("left") != F.col("edge"), F.when(F.col("left") != F.col("top"), F.col("edge"))))
    return checkpointed(_looked_up(out, prefixes, "seq", F.col("left.depth") + 1, "following").select(*waiting.columns, "left", "following", "edge"))


def _with_handles(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add to ``node``, ``up`` and ``rep`` the node's ``handle`` and its ``name``, the first turn of its edge."""
    out = nodes.withColumns({"_low": F.col("up.depth"), "_high": F.col("node.depth")})
    out = _looked_up(out, prefixes, "rep", fattest("_low", "_high"), "handle")
    return _looked_up(out, prefixes, "rep", F.col("_low") + 1, "name").drop("_low", "_high")


def compacted_trie(found: Conversations) -> DataFrame:
    """The nodes where conversations end or part, without the root: ``node`` and ``up`` (keys of it and the node above), ``rep`` (a conversation through it), ``handle`` and ``name``."""
    prefixes = found.prefixes
    waiting = found.sequences.filter("key.depth > 0").select("seq", F.col("key.depth").alias("length"), F.col("key").alias("full"))
    first = _looked_up(waiting, prefixes, "seq", F.lit(1).cast("long"), "following")
    exits = checkpointed(first.withColumns({"left": F.expr(_ROOT), "edge": F.lit(None).cast(first.schema["full"].dataType)}))
    nodes = None
    while True:
        longest = F.max_by(F.struct("seq", "full", "left"), F.struct("length", -F.col("seq"))).alias("leaf")
        leaves = exits.filter("following is not null").groupBy("following").agg(longest)
        new = leaves.select(F.col("leaf.full").alias("node"), F.col("leaf.left").alias("up"), F.col("leaf.seq").alias("rep"))
        if nodes is not None:
            cuts = exits.filter("edge is not null").select("edge", F.col("left").alias("node")).distinct()
            ends = nodes.select(F.col("node").alias("edge"), "rep", F.col("up").alias("_top")).join(cuts.select("edge").distinct(), "edge", "left_semi")
            pieces = cuts.join(ends, "edge").union(ends.select("edge", F.col("edge").alias("node"), "rep", "_top"))
            along = Window.partitionBy("edge").orderBy("node")
            pieces = pieces.select("node", F.coalesce(F.lag("node").over(along), "_top").alias("up"), "rep")
            new = new.union(pieces)
            nodes = nodes.join(cuts.select(F.col("edge").alias("node")).distinct(), "node", "left_anti")
        new = _with_handles(new, prefixes)
        nodes = checkpointed(new if nodes is None else nodes.unionByName(new))
        added = leaves.select("leaf.seq")
        waiting = checkpointed(exits.filter("following is not null").join(added, "seq", "left_anti").select("seq", "length", "full"))
        if waiting.isEmpty():
            return nodes
        exits = _exits(waiting, nodes, prefixes)


def _summed_up(nodes: DataFrame, sums: list[str], least: list[str] = []) -> DataFrame:
    """Replace ``sums`` and ``least`` of each ``node`` by the sum and minimum over all nodes below it and itself.

    In pass k a node adds what the nodes 2**k levels below it have gathered, so a trie of any depth takes as many passes as its depth has bits.
    """
    state = checkpointed(nodes.select("node", "up", *sums, *least).withColumn("next", F.col("up")))
    while not (open_ := state.filter("next is not null")).isEmpty():
        gathered = open_.groupBy(F.col("next").alias("node")).agg(*[F.sum(c).alias(f"_{c}") for c in sums], *[F.min(c).alias(f"_{c}") for c in least])
        jumps = state.select(F.col("node").alias("next"), F.col("next").alias("_next")).filter("_next is not null")
        moved = state.join(gathered, "node", "left").join(jumps, "next", "left")
        total = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums] + [F.least(c, f"_{c}").alias(c) for c in least]
        state = checkpointed(moved.select("node", "up", *total, F.col("_next").alias("next")))
    return state.drop("next")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every prefix that conversations begin with, and which conversations are whole at it.

    Inputs are those of ``distinct_conversations``. The first result has one row for each distinct prefix, the empty one included: ``node`` (its key), ``depth``,
    ``conv_id`` (the smallest conversation that begins with it), ``parent_conv_id`` (that of the prefix one turn shorter; null for the empty one), ``n_convs``
    that begin with it, ``n_children``, ``n_leaves`` (longest prefixes below it or itself), and ``saved_bytes``: what is saved in and below it if every text is kept once for each prefix
    and not for each conversation. The second has ``conv_id`` and ``key`` of every conversation, its whole length as a node. Without conversations both are empty.
    """
    found = distinct_conversations(turns, conversations)
    nodes = compacted_trie(found).select("node", "up", "rep")
    root = found.sequences.limit(1).select(F.expr(_ROOT).alias("node"), F.lit(None).cast(nodes.schema["up"].dataType).alias("up"), F.lit(None).cast("long").alias("rep"))
    nodes = nodes.union(root)
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    ends = found.sequences.select(F.col("key").alias("node"), "copies", F.col("seq").alias("first"))
    nodes = nodes.join(children, "node", "left").join(ends, "node", "left")
    nodes = checkpointed(nodes.select("node", "up", "rep", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("copies", F.lit(0)).alias("n_convs"), "first", F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves")))
    counted = _summed_up(nodes, ["n_convs", "n_leaves"], ["first"]).drop("up")

    # One row for each turn of each edge; ``rest`` is what the edge holds from this turn on.
    edges = nodes.filter("up is not null").select("node", "up", F.col("rep").alias("seq"), F.explode(F.expr("sequence(up.depth + 1, node.depth)")).alias("depth"))
    edges = edges.join(found.prefixes, ["seq", "depth"]).join(counted, "node")
    edges = edges.join(found.prefixes.select("seq", F.col("key").alias("node"), F.col("total").alias("end")), ["seq", "node"])
    rest = F.col("end") - F.col("total") + F.col("bytes")
    edges = stored(edges.select("node", "up", "depth", "key", "n_convs", "n_leaves", "first", ((F.col("n_convs") - 1) * rest).alias("rest")), "trie-edges")
    whole = edges.filter("depth = up.depth + 1").select("node", F.col("rest").alias("edge"))
    below = nodes.select("node", "up").join(whole, "node", "left").withColumn("saved", F.coalesce("edge", F.lit(0)))
    below = _summed_up(below, ["saved"]).drop("up").join(whole, "node", "left").select("node", (F.col("saved") - F.coalesce("edge", F.lit(0))).alias("below"))

    above = counted.select(F.col("node").alias("up"), F.col("first").alias("above"))
    last = F.col("depth") == F.col("node.depth")
    about = nodes.select("node", "n_children").join(below, "node")
    inner = edges.join(about, "node").join(above, "up").select(
        F.col("key").alias("node"), "depth", F.col("first").alias("conv_id"), F.when(F.col("depth") == F.col("up.depth") + 1, F.col("above")).otherwise(F.col("first")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves", (F.col("below") + F.col("rest")).alias("saved_bytes"),
    )
    top = nodes.filter("up is null").select("node", "n_children").join(counted, "node").join(below, "node")
    top = top.select("node", F.lit(0).cast("long").alias("depth"), F.col("first").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("below").alias("saved_bytes"))
    return inner.union(top), found.members


def listed_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each ``key``'s ``conv_id`` values, ascending and joined by commas, as ``node`` and ``digest``.

    A key with very many conversations is listed in pieces by many tasks; only the finished pieces meet in one task, which hashes one after the other.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = members.select(F.to_json("key").alias("group"), "key", "conv_id").repartitionByRange(parts, "group", "conv_id").sortWithinPartitions("group", "conv_id")
    key_type = members.schema["key"].dataType.simpleString()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids = batch.column("group").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i in range(len(ids)) if i == 0 or groups[i] != groups[i - 1]]
            lists = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            heads = batch.take(pa.array(starts, pa.int64()))
            yield pa.RecordBatch.from_arrays([*heads.columns, pa.array(lists, pa.string())], names=[*batch.schema.names, "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = key = digest = None
        for batch in batches:
            out = []
            for g, k, ids in zip(batch.column("group").to_pylist(), batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if g == group:
                    digest.update(b"," + ids.encode())
                else:
                    if digest is not None:
                        out.append((key, digest.hexdigest()))
                    group, key, digest = g, k, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in out], batch.schema.field("key").type), pa.array([d for _, d in out], pa.string())], names=["node", "digest"])
        if digest is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([key], batch.schema.field("key").type), "digest": [digest.hexdigest()]})

    pieces = rows.mapInArrow(listed, f"group string, key {key_type}, conv_id bigint, ids string")
    return pieces.repartition("group").sortWithinPartitions("group", "conv_id").mapInArrow(hashed, f"node {key_type}, digest string")
