"""Per-player history features: lags, career maxima, origins and the roll to next season.

All windows here partition by player. After de-duplication a player has at most one regular
season row per season, so each window partition is bounded by the length of the season range
(tens of rows) no matter how large the panel grows; the windows cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.constants import STATS, YARDAGE_STATS

ENTITY = "player_id"
PERIOD = "season"


def history_window(entity: str = ENTITY, period: str = PERIOD) -> Window:
    return Window.partitionBy(entity).orderBy(period)


def lag_columns(stats: Sequence[str] = STATS, depth: int = 3, entity: str = ENTITY, period: str = PERIOD) -> list[Column]:
    """``lag{k}_{c}``: the value of ``c`` on the player's k-th earlier row (a skipped season is
    not a gap). All lags share one window, so they plan as a single sort per player."""
    w = history_window(entity, period)
    return [F.lag(F.col(c), k).over(w).alias(f"lag{k}_{c}") for k in range(1, depth + 1) for c in stats]


def running_max_columns(
    stats: Sequence[str] = YARDAGE_STATS, entity: str = ENTITY, period: str = PERIOD
) -> list[Column]:
    """``max_{c}``: best value so far including this row, null where this row's value is null;
    ``prior_max_{c}``: best value on earlier rows only."""
    w = history_window(entity, period)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = []
    for c in stats:
        out.append(F.when(F.col(c).isNotNull(), F.max(F.col(c)).over(upto)).alias(f"max_{c}"))
        out.append(F.max(F.col(c)).over(before).alias(f"prior_max_{c}"))
    return out


def origin_options(draft: str = "draft_year", entity: str = ENTITY) -> Column:
    """Array of every distinct draft year recorded on the player's rows, null included when any
    row has none. Exploding it reproduces a join to the distinct (player, draft year) table
    without a second shuffle of the panel."""
    w = Window.partitionBy(entity)
    seen = F.array_sort(F.collect_set(F.col(draft)).over(w))
    any_null = F.max(F.col(draft).isNull()).over(w)
    return F.when(any_null, F.concat(seen, F.array(F.lit(None).cast("int")))).otherwise(seen)


def attach_origins(reg: DataFrame, draft: str = "draft_year", since: str | None = None) -> DataFrame:
    """Each row once per distinct draft year of its player, with ``tenure = season - draft``.

    A player with k recorded draft years (null counting as one) gets k rows per season, the
    behaviour of joining the panel back to its distinct origins. ``since`` names a column for the first season
    in which that draft year was recorded.
    """
    with_opts = reg.withColumn("_origins", origin_options(draft))
    if since:
        with_opts = with_opts.withColumn("_recorded", F.collect_list(F.struct(F.col(draft).alias("year"), PERIOD)).over(Window.partitionBy(ENTITY)))
    out = with_opts.drop(draft).withColumn(draft, F.explode("_origins")).drop("_origins")
    if since:
        own = F.filter("_recorded", lambda r: r["year"].eqNullSafe(F.col(draft)))
        out = out.withColumn(since, F.array_min(F.transform(own, lambda r: r[PERIOD]))).drop("_recorded")
    return out.withColumn("tenure", (F.col(PERIOD) - F.col(draft)).cast("int"))


def empty_columns(df: DataFrame) -> DataFrame:
    """Names of the columns in which every row is null or NaN (all of them on an empty input).

    One aggregation pass counts the filled values of every column at once.
    """
    counts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        filled = c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            filled = filled & ~F.isnan(c)
        counts.append(F.count(F.when(filled, F.lit(1))).alias(f.name))
    agg = df.agg(*counts)
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("n")) for n in df.columns])
        ).alias("s")
    )
    return stacked.filter(F.col("s.n") == 0).select(F.col("s.column_name").alias("column_name"))


def roll_forward(
    reg: DataFrame,
    as_of: int,
    stats: Sequence[str] = STATS,
    yardage: Sequence[str] = YARDAGE_STATS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Next season's inputs for every player with an ``as_of`` row.

    ``lag1`` takes the as-of value, ``lag2`` and ``lag3`` the values on the player's first and
    second earlier rows; ``max_{c}`` is the best value up to and including ``as_of``; tenure and
    age advance by one. Rows after ``as_of`` are filtered before the window, so they cannot
    influence the result.
    """
    w = history_window()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = reg.filter(F.col(PERIOD) <= F.lit(as_of))
    cols = [F.col(ENTITY), F.col(PERIOD), *[F.col(k) for k in keep]]
    cols.append((F.lit(as_of) - F.col("draft_year") + F.lit(1)).cast("int").alias("tenure"))
    cols.append((F.col("age") + F.lit(1.0)).alias("age"))
    for c in stats:
        cols.append(F.col(c).alias(f"lag1_{c}"))
        cols.append(F.lag(F.col(c), 1).over(w).alias(f"lag2_{c}"))
        cols.append(F.lag(F.col(c), 2).over(w).alias(f"lag3_{c}"))
    for c in yardage:
        cols.append(F.max(F.col(c)).over(upto).alias(f"max_{c}"))
    rolled = hist.select(*cols).filter(F.col(PERIOD) == F.lit(as_of))
    return rolled.withColumn("next_season", F.lit(as_of + 1).cast("int")).drop(PERIOD)


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that are null or NaN in every row (except those in ``keep``).

    One aggregation pass finds them; only the column names reach the driver.
    """
    empty = [r.column_name for r in empty_columns(df).collect() if r.column_name not in set(keep)]
    return df.drop(*empty)


def fill_missing(df: DataFrame, value: float = 0.0, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace null and NaN in numeric columns (except ``exclude``) by ``value``; strings and
    keys keep their nulls."""
    numeric = [
        f.name for f in df.schema.fields
        if f.dataType.typeName() in ("double", "float", "integer", "long", "short") and f.name not in set(exclude)
    ]
    cols = []
    for c in df.columns:
        if c in numeric:
            v = F.col(c)
            if df.schema[c].dataType.typeName() in ("double", "float"):
                v = F.nanvl(v, F.lit(None).cast("double"))
            cols.append(F.coalesce(v, F.lit(value).cast(df.schema[c].dataType)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
