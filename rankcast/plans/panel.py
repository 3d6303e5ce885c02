"""Jobs over the yearly stat panel: landing, scoring, ranks, history features and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.constants import AS_OF, ATTRIBUTES, CUTOFFS, FIRST_SEASON, LAST_SEASON, SEGMENTS, STATS, YARDAGE_STATS
from rankcast.functions.scoring import fantasy_points
from rankcast.operators import cleaning, evaluate, history, ranking
from rankcast.session import work_path
from rankcast.sources import sinks, tables

PANEL_KEY = ["player_id", "season", "season_type"]


# ---------------------------------------------------------------------------- landing


# Columns each family of jobs needs from the panel; naming them lets the scan skip the rest.
POINT_COLUMNS = ("player_name", "position", *STATS)
HISTORY_COLUMNS = ("player_name", "position", "draft_year", "age", *STATS)


def panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The clean panel: current valid version of every (player, season, season type) row,
    restricted to ``columns`` (plus key and load time) when given."""
    return cleaning.clean_panel(tables.player_seasons(spark, data_dir), columns)


def regular_panel(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return cleaning.regular_season(panel(spark, data_dir, columns))


def panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stat rows that fail validation, each with the first rule it breaks."""
    raw = tables.player_seasons(spark, data_dir)
    return cleaning.quarantine(raw, cleaning.panel_rules(), ["player_id", "season", "season_type", "loaded_at"])


def ingest_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw stat rows as the clean panel table, partitioned by season.

    Invalid rows go to a quarantine table with their reason. Both are overwritten, so a rerun
    over the same input rewrites the same tables. Returns the landed panel.
    """
    target = work_path(spark, "panel", data_dir)
    raw = tables.player_seasons(spark, data_dir)
    sinks.write_partitioned(cleaning.clean_panel(raw), f"{target}/panel", ["season"])
    quarantined = cleaning.quarantine(raw, cleaning.panel_rules(), ["player_id", "season", "season_type", "loaded_at"])
    sinks.write_table(quarantined, f"{target}/quarantine")
    return sinks.read_partitioned(spark, f"{target}/panel", tables.PLAYER_SEASONS)


MERGE_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def merge_season_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rows landed on or after 1 Jan 2025 into the panel built from earlier rows and
    report, per key in the batch, whether the merge inserted, updated or kept it.

    The panel table is landed from the earlier rows, the batch is merged into it (only the
    seasons the batch touches are rewritten) and the per-key actions are returned.
    """
    raw = tables.player_seasons(spark, data_dir)
    before = raw.filter(F.col("loaded_at") < F.lit(MERGE_CUTOFF))
    batch = raw.filter(F.col("loaded_at") >= F.lit(MERGE_CUTOFF))
    target = work_path(spark, "panel-merge", data_dir) + "/panel"
    sinks.write_partitioned(cleaning.clean_panel(before), target, ["season"])
    existing = sinks.read_partitioned(spark, target, tables.PLAYER_SEASONS)
    report = merge_actions(existing, batch).checkpoint(eager=True)
    merge_batch(spark, target, batch)
    return report


def merge_actions(existing: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Per key of the batch: 'insert', 'update' or 'same' against the existing panel rows."""
    incoming = cleaning.clean_panel(batch_raw)
    compared = [c for c in incoming.columns if c not in PANEL_KEY and c != "loaded_at"]
    old = existing.select(*PANEL_KEY, F.struct(*compared).alias("_old"))
    joined = incoming.join(old, PANEL_KEY, "left")
    same = F.struct(*[F.col(c) for c in compared]).eqNullSafe(F.col("_old"))
    action = F.when(F.col("_old").isNull(), "insert").when(same, "same").otherwise("update")
    return joined.select(*PANEL_KEY, "loaded_at", action.alias("action"))


def merge_batch(spark: SparkSession, target: str, batch_raw: DataFrame) -> None:
    """Merge a batch of raw stat rows into the panel table at ``target``.

    Only the seasons present in the batch are recomputed and overwritten (dynamic partition
    overwrite). The merged rows are checkpointed first so the write never reads the files it
    replaces. Merging the same batch again leaves the table unchanged.
    """
    existing = sinks.read_partitioned(spark, target, tables.PLAYER_SEASONS)
    valid = cleaning.valid_panel_rows(batch_raw)
    touched = valid.select("season").distinct()
    affected = existing.join(touched, "season", "left_semi")
    merged = cleaning.clean_panel(affected.unionByName(valid)).checkpoint(eager=True)
    sinks.write_partitioned(merged, target, ["season"], dynamic=True)


def duplicate_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys delivered more than once: all rows, distinct versions and the load-time span.

    Distinct versions are counted by grouping on every column (grouping treats null as equal to
    null and NaN as equal to NaN), then rolled up per key; both steps combine map-side.
    """
    raw = tables.player_seasons(spark, data_dir)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*PANEL_KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_key.filter(F.col("n_rows") > 1).select(
        *PANEL_KEY, F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"), "first_loaded_at", "last_loaded_at"
    )


# ---------------------------------------------------------------------------- scoring and ranks


def with_points(df: DataFrame) -> DataFrame:
    return df.withColumn("fantasy_pts", fantasy_points("position"))


def season_fantasy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fantasy points of every clean panel row, regular and post season."""
    return with_points(panel(spark, data_dir, POINT_COLUMNS)).select("player_id", "season", "season_type", "position", "fantasy_pts")


def segment_rows(df: DataFrame) -> DataFrame:
    """Rows of the four ranked positions with ``segment = position``."""
    return df.filter(F.col("position").isin(*SEGMENTS)).withColumn("segment", F.col("position"))


def points_order() -> list:
    """Descending points compared at two decimals, ties by ascending player id."""
    return [F.round(F.col("fantasy_pts"), 2).desc_nulls_last(), F.col("player_id").asc()]


def ranked_seasons(reg_points: DataFrame) -> DataFrame:
    rows = segment_rows(reg_points).select("season", "segment", "player_id", "player_name", "fantasy_pts")
    return ranking.ordinal_rank(rows, ["season", "segment"], points_order())


def season_position_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every regular-season row within its season and position by points."""
    reg = with_points(regular_panel(spark, data_dir, POINT_COLUMNS))
    return ranked_seasons(reg).select("season", "segment", "player_id", "fantasy_pts", "rank")


def tied_average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rank per season with tied point totals sharing the mean of their places."""
    reg = segment_rows(with_points(regular_panel(spark, data_dir, POINT_COLUMNS)))
    rows = reg.select("season", "segment", "player_id", "fantasy_pts")
    out = ranking.average_rank(rows, ["season", "segment"], F.round(F.col("fantasy_pts"), 2), [F.col("player_id").asc()])
    return out.select("season", "segment", "player_id", "fantasy_pts", "avg_rank")


def season_top_players(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten best-scoring players of each regular season and position."""
    reg = segment_rows(with_points(regular_panel(spark, data_dir, POINT_COLUMNS)))
    top = ranking.top_n(reg, ["season", "segment"], points_order(), n, "rank")
    return top.select("season", "segment", "rank", "player_id", "player_name", "fantasy_pts")


def season_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each player's position rank moved from the previous season (no bridging of gaps)."""
    ranks = season_position_ranks(spark, data_dir)
    w = Window.partitionBy("player_id").orderBy("season")
    prev_season = F.lag("season").over(w)
    adjacent = prev_season == F.col("season") - F.lit(1)
    out = ranks.select(
        "player_id",
        "season",
        "segment",
        "rank",
        F.when(adjacent, F.lag("segment").over(w)).alias("prev_segment"),
        F.when(adjacent, F.lag("rank").over(w)).alias("prev_rank"),
    )
    return out.withColumn("rank_change", (F.col("prev_rank") - F.col("rank")).cast("long"))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's regular-season career in one combining aggregation: span, seasons played,
    total and best points (earliest season on ties), and name and position of the last season."""
    reg = with_points(regular_panel(spark, data_dir, POINT_COLUMNS))
    agg = reg.groupBy("player_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).alias("n_seasons"),
        F.sum("fantasy_pts").alias("career_pts"),
        F.max("fantasy_pts").alias("best_pts"),
        F.max(F.struct(F.round("fantasy_pts", 2).alias("p"), (-F.col("season")).alias("s"))).alias("_best"),
        F.max_by(F.struct("player_name", "position"), F.col("season")).alias("_last"),
    )
    return agg.select(
        "player_id",
        F.col("_last.player_name").alias("player_name"),
        "first_season",
        "last_season",
        F.col("n_seasons").cast("long"),
        "career_pts",
        "best_pts",
        (-F.col("_best.s")).cast("int").alias("best_season"),
        F.col("_last.position").alias("last_position"),
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose listed position differs from the player's previous regular season with one."""
    reg = regular_panel(spark, data_dir, ["position"]).filter(F.col("position").isNotNull())
    w = Window.partitionBy("player_id").orderBy("season")
    out = reg.select("player_id", "season", F.lag("position").over(w).alias("from_position"), F.col("position").alias("to_position"))
    return out.filter(F.col("from_position").isNotNull() & (F.col("from_position") != F.col("to_position")))


def approx_points_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of points per season and position.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks, so
    a large group never has to be sorted in one place; its rank error is at most n/accuracy.
    """
    reg = segment_rows(with_points(regular_panel(spark, data_dir, POINT_COLUMNS)))
    q = F.percentile_approx("fantasy_pts", [0.5, 0.9, 0.99], accuracy)
    agg = reg.groupBy("season", "segment").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "season", "segment", F.col("n").cast("long"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ---------------------------------------------------------------------------- history features


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous three played seasons of every stat on each regular-season row."""
    reg = regular_panel(spark, data_dir, STATS)
    return reg.select("player_id", "season", *history.lag_columns())


def attribute_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft year, age, experience and rates of the previous three played seasons on each regular-season row."""
    lagged = regular_panel(spark, data_dir, ATTRIBUTES).select("player_id", "season", *history.lag_columns(ATTRIBUTES))
    return lagged.select("player_id", "season", *[f"lag{k}_{c}" for c in ATTRIBUTES for k in (1, 2, 3)])


def career_max_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career-best passing, rushing and receiving yards so far, with and without this season."""
    reg = regular_panel(spark, data_dir, YARDAGE_STATS)
    return reg.select("player_id", "season", *history.running_max_columns())


def origin_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct (player, draft year) pair recorded on regular-season rows."""
    return regular_panel(spark, data_dir, ["draft_year"]).select("player_id", "draft_year").distinct()


def origin_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose rows disagree on draft year (null counting as a value)."""
    reg = regular_panel(spark, data_dir, ["draft_year"])
    agg = reg.groupBy("player_id").agg(
        F.count_distinct("draft_year").alias("_n"),
        F.max(F.col("draft_year").isNull()).alias("has_null"),
        F.min("draft_year").alias("min_draft_year"),
        F.max("draft_year").alias("max_draft_year"),
    )
    n_values = (F.col("_n") + F.when(F.col("has_null"), 1).otherwise(0)).cast("long")
    out = agg.select("player_id", n_values.alias("n_values"), "min_draft_year", "max_draft_year", "has_null")
    return out.filter(F.col("n_values") > 1)


def attach_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regular-season row once per recorded draft year of its player, with tenure."""
    reg = regular_panel(spark, data_dir, ["draft_year"]).select("player_id", "season", "draft_year")
    return history.attach_origins(reg).select("player_id", "season", "draft_year", "tenure")


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel columns with no value on any regular-season row."""
    return history.empty_columns(regular_panel(spark, data_dir))


def roll_forward(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Next season's model inputs for every player who played in ``as_of``."""
    rolled = history.roll_forward(regular_panel(spark, data_dir, HISTORY_COLUMNS), as_of)
    cols = ["player_id", "next_season", "tenure", "age"]
    for c in STATS:
        cols += [f"lag1_{c}", f"lag2_{c}", f"lag3_{c}"]
    cols += [f"max_{c}" for c in YARDAGE_STATS]
    return rolled.select(*cols)


# ---------------------------------------------------------------------------- rule-based forecasts


def history_points(reg_points: DataFrame, as_of: int) -> DataFrame:
    """As-of rows of the four positions with p0 (as-of points) and p1, p2 (points on the first
    and second earlier regular-season rows, 0 when absent)."""
    w = Window.partitionBy("player_id").orderBy("season")
    hist = reg_points.filter(F.col("season") <= F.lit(as_of)).select(
        "player_id",
        "player_name",
        "position",
        "season",
        F.col("fantasy_pts").alias("p0"),
        F.coalesce(F.lag("fantasy_pts", 1).over(w), F.lit(0.0)).alias("p1"),
        F.coalesce(F.lag("fantasy_pts", 2).over(w), F.lit(0.0)).alias("p2"),
    )
    return segment_rows(hist.filter(F.col("season") == F.lit(as_of)))


def _rank_by_score(rows: DataFrame) -> DataFrame:
    order = [F.round(F.col("score"), 2).desc_nulls_last(), F.col("player_id").asc()]
    ranked = ranking.ordinal_rank(rows.select("segment", "player_id", "player_name", "score"), ["segment"], order)
    return ranked.select("segment", "player_id", "player_name", "score", "rank")


def weighted_history_ranking(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """As-of players ranked per position by 3*p0 + 2*p1 + p2, a rule-based forecast."""
    reg = with_points(regular_panel(spark, data_dir, POINT_COLUMNS))
    rows = history_points(reg, as_of).withColumn(
        "score", F.lit(3.0) * F.col("p0") + F.lit(2.0) * F.col("p1") + F.col("p2")
    )
    return _rank_by_score(rows)


def last_season_ranking(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """As-of players ranked per position by their as-of points, the naive forecast."""
    reg = with_points(regular_panel(spark, data_dir, POINT_COLUMNS))
    return _rank_by_score(history_points(reg, as_of).withColumn("score", F.col("p0")))


def _segments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SEGMENTS], "segment string")


def _history_matches(spark: SparkSession, data_dir: str, as_of: int) -> DataFrame:
    reg = with_points(regular_panel(spark, data_dir, POINT_COLUMNS))
    actual = ranked_seasons(reg.filter(F.col("season") == F.lit(as_of + 1))).select(
        "segment", "player_id", F.col("rank").alias("actual_rank")
    )
    hp = history_points(reg, as_of)
    # Both rankings are numbered in one balanced pass, with the ranking name in the group key.
    weighted = F.lit(3.0) * F.col("p0") + F.lit(2.0) * F.col("p1") + F.col("p2")
    scored = hp.select("segment", "player_id", F.array(
        F.struct(F.lit("candidate").alias("ranking"), weighted.alias("score")),
        F.struct(F.lit("baseline").alias("ranking"), F.col("p0").alias("score")),
    ).alias("_s")).select("segment", "player_id", F.explode("_s").alias("_s")).select("segment", "player_id", "_s.ranking", "_s.score")
    order = [F.round(F.col("score"), 2).desc_nulls_last(), F.col("player_id").asc()]
    both = ranking.ordinal_rank(scored, ["ranking", "segment"], order)
    top = evaluate.within_cutoff(both, CUTOFFS)
    matched = top.join(actual, ["segment", "player_id"], "inner")
    return evaluate.with_errors(matched)


def history_scorecard(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Does weighting three seasons rank next season's top players better than last season
    alone? Rank error and rho of both rankings per position, and the candidate's lift."""
    matched = _history_matches(spark, data_dir, as_of)
    metrics = evaluate.rank_metrics(matched, ["segment", "ranking"])
    wide = evaluate.side_by_side(metrics, ["segment"], "ranking", ["candidate", "baseline"])
    out = _segments(spark).join(wide, "segment", "left")
    for n in ("candidate", "baseline"):
        out = out.withColumn(f"n_matched_{n}", F.coalesce(F.col(f"n_matched_{n}"), F.lit(0)).cast("long"))
    out = evaluate.lift_columns(out, "candidate", "baseline")
    return out.select(
        "segment", "n_matched_candidate", "mae_candidate", "rho_candidate", "n_matched_baseline", "mae_baseline",
        "rho_baseline", "mae_lift", "rho_lift",
    )


def history_misses(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """The five largest rank misses of the weighted-history and last-season rankings."""
    matched = _history_matches(spark, data_dir, as_of)
    misses = evaluate.largest_misses(matched, ["segment", "ranking"], ["rank", "player_id"])
    return misses.select("segment", "ranking", "miss_no", "player_id", "rank", "actual_rank", "rank_error")


def persistence_backtest(
    spark: SparkSession, data_dir: str, first_as_of: int = FIRST_SEASON, last_as_of: int = LAST_SEASON - 1
) -> DataFrame:
    """For every as-of season, how well that season's position ranking predicts the next one.

    Last season's ranking for ``as_of`` is the season ranking of ``as_of`` itself, so every
    backtest comes from one ranking pass joined to itself shifted by a season.
    """
    reg = with_points(regular_panel(spark, data_dir, POINT_COLUMNS))
    ranks = ranked_seasons(reg).select("season", "segment", "player_id", "rank")
    pred = evaluate.within_cutoff(
        ranks.filter(F.col("season").between(first_as_of, last_as_of)), CUTOFFS
    ).withColumnRenamed("season", "as_of")
    actual = ranks.select(
        (F.col("season") - F.lit(1)).alias("as_of"), "segment", "player_id", F.col("rank").alias("actual_rank")
    )
    matched = pred.join(actual, ["as_of", "segment", "player_id"], "inner")
    metrics = evaluate.rank_metrics(matched, ["as_of", "segment"])
    groups = ranks.filter(F.col("season").between(first_as_of, last_as_of)).select(
        F.col("season").alias("as_of"), "segment"
    ).distinct()
    out = evaluate.complete_metrics(groups, metrics, ["as_of", "segment"])
    return out.select(F.col("as_of").cast("int"), "segment", "n_matched", "mae", "rho")
