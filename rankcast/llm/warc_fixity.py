"""Audit of web archive replicas with Merkle trees.

Each record of an archive file is hashed. Ranges of offsets are hashed from what lies in them, in order of offset, and wider ranges from
narrower ones, up to one root a file. Two replicas are then compared from the roots down. Only branches that differ are
followed, so a sound file costs one comparison and a damaged one a few for each damaged record.

Ranges are cut by offset and not by count, so a missing record leaves the ranges after it unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.llm.storage import checkpointed, stored

#: A range of level k covers 2**SHIFTS[k] bytes; the last holds the whole file. A range has 16 parts or,
#: on the lowest level, the records that begin in 64 KB.
SHIFTS = (0, 16, 20, 24, 28, 32, 62)


def merkle_nodes(records: DataFrame) -> DataFrame:
    """Hash trees of archive files, one row a node: ``file``, ``level``, ``at`` and ``digest``.

    ``records`` has ``file``, ``offset`` and ``record``, the bytes from that offset to the next record. Level 0 holds the records (``at`` is
    the offset), the last level the roots. A null record is hashed apart from an empty one. Repeated rows of a record count once; records that differ
    at one offset are all part of the tree. Rows without file or offset cannot be placed and are left out.
    """
    digest = F.coalesce(F.sha2("record", 256), F.lit("null"))
    leaves = records.filter("file is not null and offset is not null").select("file", F.lit(0).alias("level"), F.col("offset").cast("long").alias("at"), digest.alias("digest"))
    levels = [stored(leaves.distinct(), "archive-records")]
    for level in range(1, len(SHIFTS)):
        up = F.shiftright("at", SHIFTS[level] - SHIFTS[level - 1])
        parts = F.array_sort(F.collect_list(F.struct("at", "digest")))
        parts = F.transform(parts, lambda p: F.concat_ws(":", p["at"].cast("string"), p["digest"]))
        ranges = levels[-1].groupBy("file", up.alias("up")).agg(F.sha2(F.concat_ws(",", parts), 256).alias("digest"))
        levels.append(stored(ranges.select("file", F.lit(level).alias("level"), F.col("up").alias("at"), "digest"), "archive-ranges"))
    return reduce(DataFrame.union, levels)


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas differ, from their ``merkle_nodes``.

    Returns ``file``, ``offset`` and ``problem``: ``changed``, or ``missing`` or ``extra`` in the second replica. Equal replicas give no rows; an
    empty one gives every record of the other.
    """
    open_ranges = None
    for level in reversed(range(len(SHIFTS))):
        a, b = (x.filter(F.col("level") == level).groupBy("file", "at").agg(F.array_sort(F.collect_set("digest")).alias(n)) for x, n in ((first, "a"), (second, "b")))
        if open_ranges is not None:
            up = F.shiftright("at", SHIFTS[level + 1] - SHIFTS[level]).alias("up")
            a, b = (x.withColumn("up", up).join(open_ranges, ["file", "up"], "left_semi").drop("up") for x in (a, b))
        differ = a.join(b, ["file", "at"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        differ = checkpointed(differ)
        open_ranges = differ.select("file", F.col("at").alias("up"))
    problem = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return differ.select("file", F.col("at").alias("offset"), problem.alias("problem"))
