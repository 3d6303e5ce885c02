"""Jobs over the provider's free-agent snapshot feed: landing, current state, rankings and
feed health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.constants import CUTOFFS, SEGMENTS
from rankcast.operators import cleaning, evaluate, ranking
from rankcast.session import kept, work_path
from rankcast.sources import sinks, tables

PLAYER_KEY = ["league_id", "season", "provider_player_id"]
RANK_GROUP = ["league_id", "season", "segment"]
RECORD_COLUMNS = tables.FREE_AGENT_SNAPSHOTS.names


def valid_records(spark: SparkSession, data_dir: str, once_per_record: bool = True) -> DataFrame:
    """Valid provider records, one per record_id (or with redelivered copies left in, for jobs
    that only keep each player's latest record)."""
    return cleaning.valid_snapshots(tables.free_agent_snapshots(spark, data_dir), once_per_record)


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing validation, once per record_id, with the first rule they break."""
    raw = tables.free_agent_snapshots(spark, data_dir)
    bad = cleaning.quarantine(raw, cleaning.snapshot_rules(), ["record_id"])
    return bad.dropDuplicates(["record_id"])


def latest_records(records: DataFrame, as_of: Column | None = None, payload=None) -> DataFrame:
    """The current record per (league, season, player): latest fetch, ties by largest record id.

    With ``as_of`` only records fetched at or before it count. A combining ``max_by``
    aggregation, so a league holding a large share of the feed is reduced map-side.
    """
    if as_of is not None:
        records = records.filter(F.col("fetched_at") <= as_of)
    return cleaning.latest_per_key(records, PLAYER_KEY, ["fetched_at", "record_id"], payload)


def latest_snapshot_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every player in every league and season."""
    return latest_records(valid_records(spark, data_dir, once_per_record=False)).select(*RECORD_COLUMNS)


def preseason_cutoff() -> Column:
    """Default projection cut-off: 1 September of the record's season, 00:00 UTC."""
    return F.make_timestamp(F.col("season"), F.lit(9), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def rank_players(current: DataFrame, points: str, parts: Sequence[str] = ()) -> DataFrame:
    """Rank the four positions' players per league, season and position by ``points``
    descending, nulls last, ties by provider id.

    ``parts`` are columns that a league's season has one value of. They are kept, and rows already dealt out by them stay where they are."""
    rows = current.filter(F.col("position").isin(*SEGMENTS)).select(
        *parts, "league_id", "season", F.col("position").alias("segment"), "provider_player_id", "player_name",
        F.col(points).alias("fantasy_pts"),
    )
    order = [F.col("fantasy_pts").desc_nulls_last(), F.col("provider_player_id").asc()]
    ranked = ranking.ordinal_rank(rows, [*parts, *RANK_GROUP], order, method="window")
    return ranked.select("league_id", "season", "segment", "rank", "provider_player_id", "player_name", "fantasy_pts", *parts)


def rank_projected(spark: SparkSession, data_dir: str, as_of: Column | None = None) -> DataFrame:
    """Each league's free agents ranked per season and position by pre-season projection."""
    cutoff = preseason_cutoff() if as_of is None else as_of
    recs = latest_records(valid_records(spark, data_dir, False), cutoff, ["player_name", "position", "projected_total_points"])
    return rank_players(recs, "projected_total_points")


def rank_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's free agents ranked per season and position by points scored, as last
    reported."""
    recs = latest_records(valid_records(spark, data_dir, False), None, ["player_name", "position", "total_points"])
    return rank_players(recs, "total_points")


def export_rankings(rankings: DataFrame, path: str) -> None:
    """One ordered CSV per league, season and position, rank first."""
    sinks.ranked_csv_sink(rankings, path, RANK_GROUP)


def projected_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pre-season projection rankings, also written as one ordered file per league, season and
    position (under the work folder unless ``out_dir`` is given)."""
    ranked = kept(rank_projected(spark, data_dir))
    export_rankings(ranked, out_dir or work_path(spark, "projected-ranking-files", data_dir))
    return ranked


def final_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final-points rankings, also written as one ordered file per league, season and position."""
    ranked = kept(rank_final(spark, data_dir))
    export_rankings(ranked, out_dir or work_path(spark, "final-ranking-files", data_dir))
    return ranked


def league_draft_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One draft board per league and season across positions, by how far a projection exceeds that of the
    last player worth drafting at the position (or the lowest projection where the list is shorter)."""
    group = Window.partitionBy(*RANK_GROUP)
    limit = F.create_map(*[F.lit(x) for item in CUTOFFS.items() for x in item])[F.col("segment")]
    last = F.max(F.when(F.col("rank") == limit, F.col("fantasy_pts"))).over(group)
    ranked = rank_projected(spark, data_dir).withColumn("value", F.col("fantasy_pts") - F.coalesce(last, F.min("fantasy_pts").over(group)))
    board = Window.partitionBy("league_id", "season").orderBy(F.col("value").desc_nulls_last(), "segment", "rank")
    return ranked.select(
        "league_id", "season", F.row_number().over(board).cast("long").alias("board_rank"), "segment", F.col("rank").alias("position_rank"),
        "provider_player_id", "player_name", "fantasy_pts", "value",
    )


def projection_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each player's season projection moved within a league and season: first and
    last projection (by fetch time, then record id) and their difference."""
    recs = valid_records(spark, data_dir).filter(F.col("projected_total_points").isNotNull())
    pt = F.struct("fetched_at", "record_id", "projected_total_points")
    agg = recs.groupBy(*PLAYER_KEY).agg(F.count(F.lit(1)).alias("n_fetches"), F.min(pt).alias("_f"), F.max(pt).alias("_l"))
    return agg.select(
        *PLAYER_KEY,
        F.col("n_fetches").cast("long"),
        F.col("_f.fetched_at").alias("first_fetched_at"),
        F.col("_f.projected_total_points").alias("first_projection"),
        F.col("_l.fetched_at").alias("last_fetched_at"),
        F.col("_l.projected_total_points").alias("last_projection"),
        (F.col("_l.projected_total_points") - F.col("_f.projected_total_points")).alias("change"),
    )


def projection_top_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten biggest risers and fallers of projected points per league and season."""
    moves = projection_movement(spark, data_dir).filter(F.col("change") != 0)
    moves = moves.withColumn("direction", F.when(F.col("change") > 0, F.lit("up")).otherwise(F.lit("down")))
    order = [F.abs(F.col("change")).desc(), F.col("provider_player_id").asc()]
    top = ranking.top_n(moves, ["league_id", "season", "direction"], order, n, "mover_no")
    return top.select("league_id", "season", "direction", "mover_no", "provider_player_id", "change")


def rank_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected and final rankings numbered in one pass, labelled by ``kind``. A group holds the players of one league, season and position."""
    recs = valid_records(spark, data_dir, False)
    pre = latest_records(recs, preseason_cutoff(), ["player_name", "position", "projected_total_points"])
    fin = latest_records(recs, None, ["player_name", "position", "total_points"])
    rows = pre.select(
        F.lit("projected").alias("kind"), "league_id", "season", "position", "provider_player_id", "player_name",
        F.col("projected_total_points").alias("fantasy_pts"),
    ).unionByName(
        fin.select(
            F.lit("final").alias("kind"), "league_id", "season", "position", "provider_player_id", "player_name",
            F.col("total_points").alias("fantasy_pts"),
        )
    ).filter(F.col("position").isin(*SEGMENTS)).withColumnRenamed("position", "segment")
    order = [F.col("fantasy_pts").desc_nulls_last(), F.col("provider_player_id").asc()]
    return ranking.ordinal_rank(rows, ["kind", *RANK_GROUP], order, method="window")


def projection_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who finished above (outperformed) or below (underperformed) their pre-season
    projected rank."""
    both = rank_both(spark, data_dir)
    proj = both.filter(F.col("kind") == "projected").select(*RANK_GROUP, "provider_player_id", F.col("rank").alias("projected_rank"))
    fin = both.filter(F.col("kind") == "final").select(*RANK_GROUP, "provider_player_id", "player_name", F.col("rank").alias("final_rank"))
    j = proj.join(fin, [*RANK_GROUP, "provider_player_id"], "inner")
    gap = (F.col("projected_rank") - F.col("final_rank")).cast("long")
    verdict = F.when(gap >= 1, F.lit("outperformed")).when(gap < 0, F.lit("underperformed"))
    out = j.withColumn("rank_gap", gap).withColumn("verdict", verdict).filter(F.col("verdict").isNotNull())
    return out.select(
        "league_id", "season", "segment", "provider_player_id", "player_name", "projected_rank", "final_rank", "rank_gap", "verdict"
    )


def provider_projection_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error and rho of the provider's pre-season ranking against the final ranking, per
    league, season and position."""
    both = rank_both(spark, data_dir)
    proj = both.filter(F.col("kind") == "projected")
    fin = both.filter(F.col("kind") == "final").select(*RANK_GROUP, "provider_player_id", F.col("rank").alias("actual_rank"))
    top = evaluate.within_cutoff(proj, CUTOFFS)
    matched = top.join(fin, [*RANK_GROUP, "provider_player_id"], "inner")
    metrics = evaluate.rank_metrics(matched, RANK_GROUP)
    groups = proj.select(*RANK_GROUP).distinct()
    return evaluate.complete_metrics(groups, metrics, RANK_GROUP).select(*RANK_GROUP, "n_matched", "mae", "rho")


def projection_skill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the projections of each month order players by the points they end up with, per season and position.

    Every record of the month counts as a pair of its projection and the player's final points in that league. Whether projections
    are high or low on the whole makes no difference."""
    records = valid_records(spark, data_dir).filter(F.col("position").isin(*SEGMENTS)).select(
        *PLAYER_KEY, F.col("position").alias("segment"), F.trunc("fetched_at", "month").alias("month"), "projected_total_points"
    )
    final = latest_records(valid_records(spark, data_dir, False), None, ["position", "total_points"])
    final = final.filter(F.col("position").isin(*SEGMENTS)).select(*PLAYER_KEY, "total_points")
    by = ["season", "segment", "month"]
    return evaluate.rank_correlation(records.join(final, PLAYER_KEY), by, "projected_total_points", "total_points").select(*by, "n_pairs", "rho")


def league_snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed health per league and season: records, fetches, players, time span and late
    arrivals (ingested more than an hour after the fetch), with the league's name and format."""
    recs = valid_records(spark, data_dir)
    late = F.col("ingested_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")
    agg = recs.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("fetched_at").alias("n_fetches"),
        F.count_distinct("provider_player_id").alias("n_players"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.count(F.when(late, 1)).alias("n_late"),
    )
    lg = tables.leagues(spark, data_dir).select("league_id", "league_name", "scoring_format")
    out = agg.join(lg, "league_id", "left")
    return out.select(
        "league_id", "season", "league_name", "scoring_format", *[F.col(c).cast("long") for c in ("n_records", "n_fetches", "n_players")],
        "first_fetch", "last_fetch", F.col("n_late").cast("long"),
    )


def approx_distinct_free_agents(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct free agents per league and season (HyperLogLog++, 1% relative
    standard deviation), a fixed-size sketch per group whatever the feed volume."""
    recs = valid_records(spark, data_dir)
    agg = recs.groupBy("league_id", "season").agg(F.approx_count_distinct("provider_player_id", rsd).alias("approx_players"))
    return agg.select("league_id", "season", F.col("approx_players").cast("long"))
