"""Grading a ranking against an outcome: matching, rank error, Spearman's rho and misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.stats import mean_abs_error, pearson
from rankcast.operators.ranking import average_rank, small_group_average_rank, top_n


def with_errors(matched: DataFrame, rank: str = "rank", actual: str = "actual_rank") -> DataFrame:
    """Signed (predicted minus actual) and absolute rank error."""
    err = (F.col(rank) - F.col(actual)).cast("long")
    return matched.withColumn("rank_error", err).withColumn("abs_error", F.abs(err))


def rank_metrics(matched: DataFrame, by: Sequence[str], rank: str = "rank", actual: str = "actual_rank") -> DataFrame:
    """Per group: matched pairs, mean absolute rank error and Spearman's rho.

    Rho is the correlation of tie-averaged ranks of both columns over the matched rows; matched
    groups are bounded by an evaluation cut-off, so the re-ranking uses small windows.
    """
    m = small_group_average_rank(matched, by, rank, "_rx")
    m = small_group_average_rank(m, by, actual, "_ry")
    return m.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_matched"),
        mean_abs_error(rank, actual).alias("mae"),
        pearson("_rx", "_ry").alias("rho"),
    )


def rank_correlation(pairs: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: ``n_pairs`` and Spearman's ``rho`` of two columns, for groups of any size.

    A group may hold most rows, so no task ever ranks one by itself: both columns are ranked by range partition, and equal values
    share the mean of their places. Rho is null for fewer than two pairs or a constant side. Rows with a null on either side do not count.
    """
    rows = pairs.select(*by, F.col(x).alias("_x"), F.col(y).alias("_y")).filter("_x is not null and _y is not null").withColumn("_row", F.monotonically_increasing_id())
    for value, place in (("_x", "_rx"), ("_y", "_ry")):
        rows = average_rank(rows, by, F.col(value), [F.xxhash64("_row"), F.col("_row")], place, descending=False)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_pairs"), pearson("_rx", "_ry").alias("rho"))


def complete_metrics(groups: DataFrame, metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep every group of ``groups``; a group without matches gets n_matched 0 and null
    metrics."""
    out = groups.join(metrics, list(by), "left")
    return out.withColumn("n_matched", F.coalesce(F.col("n_matched"), F.lit(0)).cast("long"))


def largest_misses(matched: DataFrame, by: Sequence[str], order_after: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` largest absolute rank errors per group, numbered ``miss_no`` from 1."""
    order = [F.abs(F.col("rank_error")).desc(), *[F.col(c).asc() for c in order_after]]
    return top_n(matched, by, order, k, "miss_no")


def within_cutoff(df: DataFrame, cutoffs: dict[str, int], rank: str = "rank", segment: str = "segment") -> DataFrame:
    """Rows whose rank is within their segment's cut-off; other segments are dropped.

    The cut-offs become a literal CASE expression, so the filter runs inside the scan stage and
    needs no join.
    """
    limit = None
    for s, n in cutoffs.items():
        limit = F.when(F.col(segment) == F.lit(s), F.lit(n)) if limit is None else limit.when(F.col(segment) == F.lit(s), F.lit(n))
    return df.filter(F.col(rank) <= limit)


def lift_columns(wide: DataFrame, candidate: str, baseline: str) -> DataFrame:
    """``mae_lift = mae_baseline - mae_candidate`` and ``rho_lift = rho_candidate - rho_baseline``;
    positive is better for the candidate in both."""
    return wide.withColumn("mae_lift", F.col(f"mae_{baseline}") - F.col(f"mae_{candidate}")).withColumn(
        "rho_lift", F.col(f"rho_{candidate}") - F.col(f"rho_{baseline}")
    )


def side_by_side(metrics: DataFrame, by: Sequence[str], ranking: str, names: Sequence[str]) -> DataFrame:
    """Pivot long metrics (one row per group and ranking) to one row per group with
    ``n_matched_{name}``, ``mae_{name}`` and ``rho_{name}`` columns, without a pivot job."""
    aggs = []
    for n in names:
        sel = F.col(ranking) == F.lit(n)
        aggs += [
            F.max(F.when(sel, F.col("n_matched"))).alias(f"n_matched_{n}"),
            F.max(F.when(sel, F.col("mae"))).alias(f"mae_{n}"),
            F.max(F.when(sel, F.col("rho"))).alias(f"rho_{n}"),
        ]
    return metrics.groupBy(*by).agg(*aggs)
