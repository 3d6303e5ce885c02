"""Validation, de-duplication and cleaning of landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.constants import FIRST_SEASON, LAST_SEASON, NON_NEGATIVE_COUNTS, PROVIDER_POSITIONS, SEASON_TYPES
from rankcast.functions.names import is_blank, trim_space


def fails(cond: Column) -> Column:
    """True only when ``cond`` is definitely true; a null test result passes."""
    return F.coalesce(cond, F.lit(False))


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else null."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(list(rules)):
        out = F.when(fails(cond), F.lit(name)).otherwise(out)
    return out


def panel_rules(first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON) -> list[tuple[str, Column]]:
    """Failure conditions of a stat row, in the order they are reported."""
    negative = None
    for c in NON_NEGATIVE_COUNTS:
        cond = F.col(c) < F.lit(0.0)
        negative = cond if negative is None else (negative | cond)
    return [
        ("season", ~F.col("season").between(first_season, last_season)),
        ("season_type", ~F.col("season_type").isin(*SEASON_TYPES)),
        (
            "games",
            (~F.col("games_played_season").between(0, 17)) | (F.col("games_played_career") < F.lit(0)),
        ),
        # NaN < 0 is false in Spark, so NaN counts pass like nulls.
        ("negative_count", negative),
    ]


def snapshot_rules() -> list[tuple[str, Column]]:
    """Failure conditions of a provider record, in the order they are reported."""
    return [
        ("name", is_blank("player_name")),
        ("position", ~F.col("position").isin(*PROVIDER_POSITIONS)),
        ("time", F.col("ingested_at") < F.col("fetched_at")),
    ]


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all) DOUBLE columns."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = set(doubles if columns is None else [c for c in columns if c in doubles])
    return df.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple, carrying ``payload``
    (default: every other column).

    Written as a grouped ``max_by`` rather than a ranking window: the aggregate combines rows
    map-side, so a key repeated in a third of the input is reduced before the shuffle instead of
    being sorted in one task. The payload is packed into one struct, which the optimizer cannot
    prune, so callers name the columns they need and the scan reads only those.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_latest"))
    out = picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])
    return out.select(*[c for c in df.columns if c in set(keys) | set(payload)])


def valid_panel_rows(raw: DataFrame) -> DataFrame:
    """Raw stat rows that pass every validation rule."""
    bad = None
    for _, cond in panel_rules():
        bad = fails(cond) if bad is None else (bad | fails(cond))
    return raw.filter(~bad)


PANEL_KEY = ("player_id", "season", "season_type")


def clean_panel(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The current valid version of each (player_id, season, season_type) stat row.

    Invalid rows are left out, the latest ``loaded_at`` wins (identical copies count once), NaN
    doubles become null and names lose surrounding white space. Nothing is filled or derived.
    With ``columns`` only those (besides the key and ``loaded_at``) are carried, so the scan
    reads just them and the validation columns.
    """
    valid = valid_panel_rows(raw)
    payload = None
    if columns is not None:
        payload = ["loaded_at", *[c for c in raw.columns if c in set(columns) and c not in PANEL_KEY and c != "loaded_at"]]
    latest = latest_per_key(valid, list(PANEL_KEY), ["loaded_at"], payload)
    cleaned = nan_to_null(latest)
    if "player_name" in cleaned.columns:
        cleaned = cleaned.withColumn("player_name", trim_space("player_name"))
    return cleaned


def regular_season(panel: DataFrame) -> DataFrame:
    """Regular-season rows of the clean panel: one per player and season."""
    return panel.filter(F.col("season_type") == F.lit("REG"))


def quarantine(raw: DataFrame, rules: Sequence[tuple[str, Column]], columns: Sequence[str]) -> DataFrame:
    """Rows failing any rule, each with the first rule it breaks as ``reason``."""
    reason = first_failure(rules)
    return raw.select(*columns, reason.alias("reason")).filter(F.col("reason").isNotNull())


def valid_snapshots(raw: DataFrame, once_per_record: bool = True) -> DataFrame:
    """Valid provider records with NaN points as null and trimmed names.

    Redeliveries carry the same record_id and identical values, so a combining
    ``dropDuplicates`` keeps one of each without sorting. Jobs that only keep the latest record
    per player pass ``once_per_record=False``: identical copies cannot change which record is
    latest, so that shuffle is skipped.
    """
    bad = None
    for _, cond in snapshot_rules():
        bad = fails(cond) if bad is None else (bad | fails(cond))
    once = raw.filter(~bad)
    if once_per_record:
        once = once.dropDuplicates(["record_id"])
    once = nan_to_null(once, ["projected_total_points", "total_points"])
    return once.withColumn("player_name", trim_space("player_name"))
