"""Ranking operators that stay correct and balanced when one group holds most of the rows.

A ranking window ``row_number() OVER (PARTITION BY group ORDER BY score)`` sorts each group in a
single task. Rankings here have few groups (four positions, a handful of seasons), so one group
can hold a third of the data. ``ordinal_rank`` therefore spreads each group over many tasks:

1. range-partition on ``(group, order)`` so every task receives a contiguous slice of the
   global order, slices of a hot group landing in many tasks;
2. sort within each task and number the rows there;
3. count rows per (task, group) - at most ``partitions + groups`` rows - and add the counts of
   earlier tasks of the same group as an offset.

The numbered rows are checkpointed to the shared checkpoint folder before they are counted and
joined. Range bounds come from sampling, and two evaluations of the same range shuffle may pick
different bounds; reading one materialised copy keeps task numbers consistent between the
counts and the rows, and also cuts the lineage so a lost executor does not re-run the shuffle.

The offset table is bounded by the number of range partitions plus the number of groups. It is
materialised and counted, and broadcast only when it is within ``broadcast_rows``; beyond that
(very many groups) it is joined with a shuffle instead. Ranks equal those of the plain window whenever ``order`` is a total order inside
each group; ``method="window"`` keeps the plain window for rankings with many small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.session import checkpoint_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ordinal_rank(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    method: str = "range",
    partitions: int | None = None,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Number rows 1..n within each group of ``by`` in ``order``; ties get distinct ranks.

    ``order`` must make rows of a group totally ordered (end it with a unique key) so that the
    result does not depend on partitioning or retries.
    """
    if method == "window":
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("long"))
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(list(by)) + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rk_part", F.spark_partition_id())
        .withColumn("_rk_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = numbered.groupBy("_rk_part", *by).agg(
        F.min("_rk_row").alias("_rk_first"), F.count(F.lit(1)).alias("_rk_n")
    )
    before = Window.partitionBy(*by).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col("_rk_part").alias("_sp_part"),
        *[F.col(b).alias(f"_sp_{b}") for b in by],
        "_rk_first",
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_before"),
    ).checkpoint(eager=True)
    small = spans.count() <= broadcast_rows
    cond = numbered["_rk_part"] == spans["_sp_part"]
    for b in by:
        cond = cond & numbered[b].eqNullSafe(spans[f"_sp_{b}"])
    joined = numbered.join(F.broadcast(spans) if small else spans, cond, "inner")
    rank = (F.col("_rk_row") - F.col("_rk_first") + F.col("_rk_before") + F.lit(1)).cast("long")
    return joined.withColumn(rank_col, rank).drop(
        "_rk_part", "_rk_row", "_rk_first", "_rk_before", "_sp_part", *[f"_sp_{b}" for b in by]
    )


def average_rank(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    tiebreak: Sequence[Column],
    rank_col: str = "avg_rank",
    descending: bool = True,
    method: str = "range",
) -> DataFrame:
    """Rank with ties sharing the mean of the places they occupy.

    Places come from ``ordinal_rank``; the tie groups are then aggregated (a combining
    aggregation, so a long run of equal values is reduced before the shuffle) and joined back.
    """
    order_val = value.desc_nulls_last() if descending else value.asc_nulls_last()
    ranked = ordinal_rank(df.withColumn("_ar_v", value), by, [order_val] + list(tiebreak), "_ar_pos", method)
    ties = ranked.groupBy(*by, "_ar_v").agg(
        ((F.min("_ar_pos") + F.max("_ar_pos")) / F.lit(2.0)).alias(rank_col)
    )
    ties = ties.select(*[F.col(b).alias(f"_ar_{b}") for b in by], F.col("_ar_v").alias("_ar_tv"), rank_col)
    cond = ranked["_ar_v"].eqNullSafe(ties["_ar_tv"])
    for b in by:
        cond = cond & ranked[b].eqNullSafe(ties[f"_ar_{b}"])
    out = ranked.join(ties, cond, "inner")
    return out.drop("_ar_pos", "_ar_v", "_ar_tv", *[f"_ar_{b}" for b in by])


def small_group_average_rank(df: DataFrame, by: Sequence[str], value: str, rank_col: str) -> DataFrame:
    """Tie-averaged ascending rank for groups known to be small (at most a cut-off's rows).

    ``rank() + (ties - 1) / 2`` with plain windows, which is cheaper than the balanced path when
    each group holds a few dozen rows.
    """
    w_order = Window.partitionBy(*by).orderBy(F.col(value).asc())
    w_ties = Window.partitionBy(*by, value)
    return df.withColumn(
        rank_col, F.rank().over(w_order).cast("double") + (F.count(F.lit(1)).over(w_ties) - F.lit(1)) / F.lit(2.0)
    )


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, col: str) -> DataFrame:
    """First ``n`` rows of each group, numbered in ``col``.

    The literal bound lets Spark insert a partial top-n (``WindowGroupLimit``) before the
    shuffle, so each task forwards at most ``n`` rows per group whatever the group's size.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(col, F.row_number().over(w).cast("long")).filter(F.col(col) <= F.lit(n))
