"""Explicit schemas of the landed tables and readers that apply them.

Reading with a declared schema keeps jobs independent of file-footer inference and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAYER_SEASONS = _schema(
    ("player_id", _S), ("player_name", _S), ("position", _S), ("season", _I), ("season_type", _S),
    ("team", _S), ("conference", _S), ("division", _S), ("college", _S), ("draft_year", _I),
    ("draft_round", _D), ("draft_pick", _D), ("draft_ovr", _D), ("birth_year", _D), ("age", _D),
    ("height", _D), ("weight", _D), ("years_exp", _D), ("games_played_season", _I),
    ("games_played_career", _I), ("passing_yards", _D), ("pass_touchdown", _D), ("interception", _D),
    ("passer_rating", _D), ("comp_pct", _D), ("ypa", _D), ("rushing_yards", _D), ("rush_touchdown", _D),
    ("receptions", _D), ("receiving_yards", _D), ("receiving_touchdown", _D), ("td_per_target", _D),
    ("team_targets_share", _D), ("fumble", _D), ("age_at_rookie", _D), ("adot", _D), ("loaded_at", _TS),
)

FREE_AGENT_SNAPSHOTS = _schema(
    ("record_id", _L), ("league_id", _L), ("season", _I), ("fetched_at", _TS), ("ingested_at", _TS),
    ("provider_player_id", _L), ("player_name", _S), ("position", _S), ("pro_team", _S),
    ("injury_status", _S), ("percent_owned", _D), ("projected_total_points", _D), ("total_points", _D),
)

PLAYER_XREF = _schema(
    ("player_id", _S), ("provider_player_id", _L), ("provider_name", _S), ("position", _S), ("updated_at", _TS),
)

RANKED_LISTS = _schema(
    ("file_path", _S), ("line_no", _I), ("lead_index", _L), ("player_name", _S), ("fantasy_pts", _D),
    ("passing_yards", _D), ("rushing_yards", _D), ("rush_touchdown", _D), ("pass_touchdown", _D),
    ("interception", _D), ("receiving_yards", _D), ("receptions", _D), ("receiving_touchdown", _D),
    ("fumble", _D),
)

RANKING_FILES = _schema(("file_path", _S), ("content", _S))

NAME_ALIASES = _schema(("alias", _S), ("canonical", _S), ("segment", _S), ("added_at", _TS))

LEAGUES = _schema(
    ("league_id", _L), ("league_name", _S), ("team_count", _I), ("scoring_format", _S),
    ("first_season", _I), ("is_public", _B),
)

SCHEMAS = {
    "player_seasons": PLAYER_SEASONS,
    "free_agent_snapshots": FREE_AGENT_SNAPSHOTS,
    "player_xref": PLAYER_XREF,
    "ranked_lists": RANKED_LISTS,
    "ranking_files": RANKING_FILES,
    "name_aliases": NAME_ALIASES,
    "leagues": LEAGUES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_seasons")


def free_agent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "free_agent_snapshots")


def player_xref(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_xref")


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranked_lists")


def ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranking_files")


def name_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_aliases")


def leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leagues")
