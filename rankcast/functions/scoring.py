"""Fantasy points as a Spark column expression."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankcast.constants import DEFAULT_WEIGHTS, QB_WEIGHTS


def stat_or_zero(name: str) -> Column:
    """The stat's value, with null and NaN counted as 0."""
    c = F.col(name)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def weighted_sum(weights: Iterable[tuple[str, int, int]]) -> Column:
    """Sum of ``stat * num / den`` terms, added left to right in the given order.

    Division terms are written as ``stat / den`` so the result is bit-identical to the same
    formula evaluated by hand or by another SQL engine.
    """
    total = None
    for name, num, den in weights:
        v = stat_or_zero(name)
        term = v * F.lit(float(abs(num))) if abs(num) != 1 else v
        if den != 1:
            term = term / F.lit(float(den))
        if total is None:
            total = term if num > 0 else -term
        else:
            total = total + term if num > 0 else total - term
    return total


def fantasy_points(position: Column | str = "position", qb_weights=QB_WEIGHTS, default_weights=DEFAULT_WEIGHTS) -> Column:
    """Points of a stat line: QB weights where position is 'QB', the default weights otherwise
    (a null position included)."""
    pos = F.col(position) if isinstance(position, str) else position
    return F.when(pos == F.lit("QB"), weighted_sum(qb_weights)).otherwise(weighted_sum(default_weights))
