"""Mix document sources to target weights by systematic sampling.

Every document of a source is expected to appear as many times as the source's target is of its
size. Summed up along the source's documents, these expected copies grow by steps; a random
offset is added once for each source, and a document is emitted once for every whole number that its step crosses.
Documents are lined up by size, so the words taken come within about one document of the target.

A source may hold most of the corpus, so its documents are never put in one task: they are cut into
ranges, summed up inside each, and the sums of earlier ranges are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.storage import checkpointed

#: Expected copies are whole numbers of this part, so that sums do not depend on their order.
UNIT = 1 << 20


def n_words(text: str = "text"):
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the distinct ``source`` values, by code point and null last, the ``weights`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.select("source").distinct().withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share the total size among sources by weight, none above ``most`` times its own size.

    ``sizes`` has one row a source: ``source``, ``source_size``, ``weight``. What a source cannot take is shared
    again by weight among the others. That ends at one level for which the targets ``min(most * size, level * weight)`` add up to the
    total; the level is found by walking the sources from the first to fill up. Adds ``target``. Sources of size 0 get 0.
    """
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy())
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total - before) / rest
    steps = sizes.withColumn("level", F.when(level * F.col("weight") <= full, level))
    first = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return steps.withColumn("target", F.coalesce(F.least(full, first * F.col("weight")), full)).drop("level")


def mixed_copies(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words, not null); ``weights`` has ``source`` and ``weight`` (above 0) and defaults
    to ``cycled_weights``. Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, one row for
    each row of ``docs``. A null source is a source of its own. A source that ``weights`` lacks is left out (target 0), and so is one without words. Reruns over the same
    rows agree. Repeated rows are sampled each on its own.
    """
    docs = docs.select("doc_id", "source", "size")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = checkpointed(docs.repartitionByRange(parts, "source", "size", F.xxhash64("doc_id"), "doc_id").withColumn("part", F.spark_partition_id()))

    sums = line.groupBy("source", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("part_size"))
    sums = checkpointed(sums)
    sizes = sums.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    given = cycled_weights(sizes) if weights is None else weights
    known = sizes.join(given.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    rate = F.coalesce(F.floor(F.try_divide("target", "source_size") * UNIT + 0.5), F.lit(0)).cast("long")
    targets = source_targets(known, most).withColumn("rate", F.least(rate, F.lit(int(most * UNIT))))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows", "part_size").alias("o")
    offsets = offsets.join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select("o.*", "source_size", "target", "rate")

    within = Window.partitionBy("source", "part").orderBy("size", F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = line.withColumn("nth", F.row_number().over(within)).alias("l")
    both = F.col("l.source").eqNullSafe(F.col("o.source")) & (F.col("l.part") == F.col("o.part"))
    joined = ranked.join(offsets.alias("o"), both, "left").select("l.*", "earlier", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("rate", F.lit(0)).alias("rate"))
    start = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(UNIT))
    summed = (F.col("earlier") + F.col("nth")) * F.col("rate") + start
    copies = F.floor(summed / UNIT) - F.floor((summed - F.col("rate")) / UNIT)
    return joined.select("doc_id", "source", "size", "source_size", "target", F.coalesce(copies, F.lit(0)).cast("long").alias("copies"))
