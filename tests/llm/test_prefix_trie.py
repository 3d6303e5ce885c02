"""The shared prefixes of conversations against a plain trie held in dictionaries."""

import hashlib
import random
from collections import defaultdict

from rankcast.llm.prefix_trie import listed_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def plain_trie(turns, ids):
    """Every prefix with (conv_id, depth, parent, conversations, children, leaves, saved bytes, digest of whole conversations)."""
    whole = defaultdict(list)
    for conv, turn, role, text in turns:
        whole[conv].append((-1 if turn is None else turn, role or "", text or ""))
    whole = {c: [t[1:] for t in sorted(whole.get(c, []), key=lambda t: t[0])] for c in {*whole, *ids}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, texts in whole.items():
        for depth in range(len(texts) + 1):
            members[tuple(texts[:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    rows, leaves, saved = [], {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(whole[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(members[prefix]), len(prefix), parent, len(members[prefix]), len(children[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


def found(spark, turns, ids=()):
    rows = spark.createDataFrame([(*t, "clashing", 1) for t in turns], SCHEMA)
    nodes, members = prefix_trie(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None)
    out = nodes.join(listed_digests(members), "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "digest")
    return sorted((tuple(r) for r in out.collect()), key=str)


def test_random_conversations_match_a_plain_trie(spark):
    draw = random.Random(5)
    turns = []
    for conv in range(30):
        turns += [(conv, i, draw.choice(["user", None]), draw.choice(["a", "bé", ""])) for i in range(draw.randrange(6))]
    assert found(spark, turns, range(30)) == plain_trie(turns, range(30))


def test_odd_conversations(spark):
    turns = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (2, 9, "", ""), (3, 1, "user", "first"), (3, 2, "", ""), (3, 3, "user", "x" * 100_000), (4, 1, "userf", "irst")]
    assert found(spark, turns, [7, 1, 7]) == plain_trie(turns, [7, 1])
    assert found(spark, []) == []
    assert [r[:4] for r in found(spark, [], [3, 8])] == [(3, 0, None, 2)]


def test_long_conversations_that_fill_several_tasks(spark):
    """Two conversations hold nearly all turns; others leave them at many depths."""
    turns = [(c, i, "user", str(i if i < 700 else i * c)) for c in (5, 6) for i in range(900)]
    turns += [(10 + d, i, "user", str(i) if i < d else "off") for d in range(1, 40, 3) for i in range(d + 1)]
    turns += [(c, i, "user", str(i)) for c in (100, 101, 102) for i in range(20)]
    assert found(spark, turns) == plain_trie(turns, [])
