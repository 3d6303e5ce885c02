"""Aggregate expressions for rank accuracy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_abs_error(predicted: str, actual: str) -> Column:
    """Mean absolute difference of two rank columns (null over no rows)."""
    return F.avg(F.abs(F.col(predicted) - F.col(actual)).cast("double"))


def pearson(x: str, y: str) -> Column:
    """Population correlation of two columns, null when fewer than two rows or either side is
    constant. Applied to tie-averaged ranks it is Spearman's rho.

    ``corr`` raises on a constant column under ANSI mode, so the ratio is written out with a
    guarded denominator.
    """
    cov = F.covar_pop(F.col(x), F.col(y))
    den = F.stddev_pop(F.col(x)) * F.stddev_pop(F.col(y))
    return F.when((F.count(F.col(x)) >= 2) & (den > 0), cov / den)
