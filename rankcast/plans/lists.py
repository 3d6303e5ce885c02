"""Jobs over landed ranking files: scan, checks, aliasing, comparison and evaluation.

Every run lands twelve files: for each position a model ranking, the provider's projected
ranking and the provider's final ranking. A file's line order is its rank.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from rankcast.constants import CUTOFFS, STATS, SWEEP_CUTOFFS
from rankcast.functions.names import normal_name
from rankcast.functions.scoring import fantasy_points
from rankcast.operators import evaluate
from rankcast.session import work_path
from rankcast.sources import files, sinks, tables

LIST_STATS = list(STATS)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Attach run, season, segment and kind (from the file path) and rank (from the line number)
    to landed ranking lines; lines of files with any other name are dropped.

    ``lead_index`` is never used: in provider files it is a pre-sort index, not a rank.
    """
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    seg = F.regexp_extract(name, r"^(?:provider_)?(qb|rb|wr|te)_(?:predictions|final)\.csv$", 1)
    kind = (
        F.when(name.rlike(r"^(qb|rb|wr|te)_predictions\.csv$"), F.lit("model"))
        .when(name.rlike(r"^provider_(qb|rb|wr|te)_predictions\.csv$"), F.lit("projected"))
        .when(name.rlike(r"^provider_(qb|rb|wr|te)_final\.csv$"), F.lit("final"))
    )
    season = F.regexp_extract("file_path", r"season=(\d+)", 1)
    out = lines.select(
        "file_path",
        "line_no",
        F.regexp_extract("file_path", r"^(.*/)", 1).alias("run"),
        F.when(season != F.lit(""), season.cast("int")).alias("season"),
        F.upper(seg).alias("segment"),
        kind.alias("kind"),
        F.col("line_no").cast("long").alias("rank"),
        "player_name",
        "fantasy_pts",
        *LIST_STATS,
    )
    return out.filter(F.col("kind").isNotNull())


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_lines(tables.ranked_lists(spark, data_dir))


def ranked_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed ranking lines as one table keyed by run, segment, kind and rank."""
    return scanned(spark, data_dir).select(
        "run", "season", "segment", "kind", "rank", "player_name", "fantasy_pts", *LIST_STATS
    )


def file_lines(contents: DataFrame) -> DataFrame:
    """Every line of ranking files held as text (``file_path``, ``content``), with its numbers read as numbers."""
    lines = files.ranked_contents(contents, {"lead_index": "", "player_name": "player_name", "fantasy_pts": "fantasy_pts"} | {c: c for c in LIST_STATS})
    numbers = [F.col(c).try_cast("double").alias(c) for c in ("fantasy_pts", *LIST_STATS)]
    return lines.select("file_path", "line_no", F.col("lead_index").try_cast("long").alias("lead_index"), "player_name", *numbers)


def ranked_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the landed ranking files, ranked by line order whatever columns each file has."""
    return file_lines(tables.ranking_files(spark, data_dir))


def ranked_list_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: line count, gapless numbering, non-increasing points, repeated names, and
    negative and zero scores. A file is one bounded ranking, so the order check is a window
    over one file."""
    lines = scanned(spark, data_dir)
    w = Window.partitionBy("file_path").orderBy("line_no")
    rises = F.col("fantasy_pts") > F.lag("fantasy_pts").over(w)
    flagged = lines.withColumn("_rise", F.coalesce(rises, F.lit(False)))
    agg = flagged.groupBy("file_path", "run", "segment", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("_min"),
        F.max("line_no").alias("_max"),
        F.count_distinct("line_no").alias("_distinct"),
        F.max("_rise").alias("_any_rise"),
        F.count_distinct("player_name").alias("_names"),
        F.count(F.when(F.col("fantasy_pts") < 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("fantasy_pts") == 0, 1)).alias("n_zero"),
    )
    gapless = (F.col("_min") == 1) & (F.col("_max") == F.col("n_lines")) & (F.col("_distinct") == F.col("n_lines"))
    return agg.select(
        "file_path",
        "run",
        "segment",
        "kind",
        F.col("n_lines").cast("long"),
        gapless.alias("gapless"),
        (~F.col("_any_rise")).alias("ordered"),
        (F.col("n_lines") - F.col("_names")).cast("long").alias("n_repeated_names"),
        F.col("n_negative").cast("long"),
        F.col("n_zero").cast("long"),
    )


def list_score_check(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Model lines whose stated points differ from the points implied by their predicted stats."""
    model = scanned(spark, data_dir).filter(F.col("kind") == "model")
    out = model.withColumn("recomputed_pts", fantasy_points("segment")).withColumn(
        "difference", F.col("fantasy_pts") - F.col("recomputed_pts")
    )
    return out.filter(F.abs(F.col("difference")) > F.lit(tolerance)).select(
        "file_path", "line_no", "player_name", "fantasy_pts", "recomputed_pts", "difference"
    )


# ---------------------------------------------------------------------------- aliases


def current_aliases(aliases: DataFrame) -> DataFrame:
    """Per (segment, alias) the canonical spelling of the latest added row, ties by smallest
    canonical, in one combining aggregation."""
    pick = F.min(F.struct((-F.unix_micros("added_at")).alias("t"), F.col("canonical").alias("c")))
    return aliases.groupBy("segment", "alias").agg(pick["c"].alias("canonical"))


def alias_names(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each line's name by its current canonical in the same segment (one step, exact
    whole-name match); keeps the written name as ``original_name``."""
    current = current_aliases(aliases).select(
        F.col("segment").alias("_a_segment"), F.col("alias").alias("_a_alias"), F.col("canonical").alias("_a_canonical")
    )
    cond = (lines["segment"] == current["_a_segment"]) & (lines["player_name"] == current["_a_alias"])
    joined = lines.join(current, cond, "left")
    return joined.select(
        *[c for c in lines.columns if c != "player_name"],
        F.col("player_name").alias("original_name"),
        F.coalesce(F.col("_a_canonical"), F.col("player_name")).alias("player_name"),
        F.coalesce(F.col("_a_canonical") != F.col("player_name"), F.lit(False)).alias("aliased"),
    )


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-list names replaced by their canonical spelling from the alias table."""
    model = scanned(spark, data_dir).filter(F.col("kind") == "model")
    out = alias_names(model, tables.name_aliases(spark, data_dir))
    return out.select("run", "segment", "rank", "original_name", "player_name", "aliased")


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow alias to canonical until no alias applies; cycles give null.

    Pointer doubling: each round joins the mapping with itself, so after r rounds every alias
    points 2^r steps ahead (or to the end of its chain). A chain is at most as long as the
    number of aliases in its segment, so ceil(log2(n + 1)) rounds resolve every chain, and a
    name that still points at an alias afterwards lies on a cycle. Each round is checkpointed
    so the plan does not double in size with every self-join.
    """
    edges = current_aliases(tables.name_aliases(spark, data_dir)).checkpoint(eager=True)
    longest = edges.groupBy("segment").count().agg(F.max("count")).first()[0] or 0
    state = edges.select("segment", "alias", F.col("canonical").alias("target"), F.lit(1).cast("long").alias("hops"))
    span = 1
    while span <= longest:
        nxt = state.select(
            F.col("segment").alias("_s"), F.col("alias").alias("_from"), F.col("target").alias("_to"), F.col("hops").alias("_h")
        )
        joined = state.join(nxt, (state["segment"] == nxt["_s"]) & (state["target"] == nxt["_from"]), "left")
        state = joined.select(
            "segment",
            "alias",
            F.coalesce(F.col("_to"), F.col("target")).alias("target"),
            (F.col("hops") + F.coalesce(F.col("_h"), F.lit(0))).alias("hops"),
        ).checkpoint(eager=True)
        span *= 2
    alias_keys = edges.select(F.col("segment").alias("_s"), F.col("alias").alias("_k"))
    check = state.join(alias_keys, (state["segment"] == alias_keys["_s"]) & (state["target"] == alias_keys["_k"]), "left")
    cyclic = F.col("_k").isNotNull()
    return check.select(
        "segment",
        "alias",
        F.when(~cyclic, F.col("target")).alias("resolved"),
        F.when(~cyclic, F.col("hops")).cast("long").alias("hops"),
        cyclic.alias("cyclic"),
    )


# ---------------------------------------------------------------------------- comparison


def compare_lines(model: DataFrame, provider: DataFrame) -> DataFrame:
    """Join model and provider lines of the same run and segment by exact name (every pair of
    equal names counts) and classify the rank gap; gap 0 and unmatched lines are dropped."""
    m = model.select(
        "run", "season", "segment", "player_name", F.col("fantasy_pts").alias("fantasy_pts_model"), F.col("rank").alias("model_rank")
    )
    p = provider.select(
        "run", "segment", "player_name", F.col("fantasy_pts").alias("fantasy_pts_provider"), F.col("rank").alias("provider_rank")
    )
    j = m.join(p, ["run", "segment", "player_name"], "inner")
    gap = (F.col("provider_rank") - F.col("model_rank")).cast("long")
    verdict = F.when(gap >= 1, F.lit("undervalued")).when(gap < 0, F.lit("overvalued"))
    out = j.withColumn("rank_gap", gap).withColumn("verdict", verdict).filter(F.col("verdict").isNotNull())
    return out.select(
        "run", "season", "segment", "player_name", "fantasy_pts_model", "fantasy_pts_provider", "model_rank",
        "provider_rank", "rank_gap", "verdict",
    )


def compare_rankings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Players the model ranks above (undervalued) or below (overvalued) the provider's
    projection, per run and position, matched by exact name; also written as one table per
    verdict and segment."""
    lines = scanned(spark, data_dir)
    out = compare_lines(lines.filter(F.col("kind") == "model"), lines.filter(F.col("kind") == "projected"))
    export_comparison(out, out_dir or work_path(spark, "comparison-tables", data_dir))
    return out


def compare_rankings_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``compare_rankings`` after replacing model names by their canonical spelling."""
    lines = scanned(spark, data_dir)
    model = alias_names(lines.filter(F.col("kind") == "model"), tables.name_aliases(spark, data_dir))
    return compare_lines(model.drop("original_name", "aliased"), lines.filter(F.col("kind") == "projected"))


def valuation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often players called undervalued or overvalued really finished above or below the provider's rank.

    A call is compared with every final line of its name. The final ranks of a name are few, so they join as one array."""
    finals = scanned(spark, data_dir).filter(F.col("kind") == "final").groupBy("run", "segment", "player_name").agg(F.collect_list("rank").alias("_actual"))
    calls = compare_rankings_aliased(spark, data_dir).join(finals, ["run", "segment", "player_name"], "left")
    sign = F.when(F.col("verdict") == "undervalued", 1).otherwise(-1)
    gains = F.transform(F.coalesce("_actual", F.array().cast("array<bigint>")), lambda a: sign * (F.col("provider_rank") - a))
    agg = calls.withColumn("_gains", gains).groupBy("run", "season", "segment", "verdict").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(F.size("_gains")).alias("n_matched"),
        F.sum(F.size(F.filter("_gains", lambda g: g > 0))).alias("n_hits"),
        F.sum(F.aggregate("_gains", F.lit(0).cast("long"), lambda s, g: s + g)).alias("_gain"),
    )
    pairs = F.when(F.col("n_matched") > 0, F.col("n_matched"))
    return agg.select("run", "season", "segment", "verdict", "n_calls", "n_matched", "n_hits", (F.col("n_hits") / pairs).alias("hit_rate"), (F.col("_gain") / pairs).alias("mean_gain"))


def review_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """The model, projected and final lists of each run side by side, from scanned ``lines``.

    Model names are replaced by their canonical spelling first. Every line of every list appears: lines meet by exact name, each combination
    of a name's lines is a row, and a list without the name leaves nulls. A null name meets nothing.
    """
    model = alias_names(lines.filter(F.col("kind") == "model"), aliases)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("run", "segment", "player_name", F.col("season").alias(f"{name}_season"), F.col("rank").alias(f"{name}_rank"), F.col("fantasy_pts").alias(f"{name}_pts"))

    met = side(model, "model")
    for kind in ("projected", "final"):
        met = met.join(side(lines.filter(F.col("kind") == kind), kind), ["run", "segment", "player_name"], "full")
    gap = F.col("projected_rank") - F.col("model_rank")
    return met.select(
        "run", F.coalesce("model_season", "projected_season", "final_season").alias("season"), "segment", "player_name",
        "model_rank", "projected_rank", "final_rank", "model_pts", "projected_pts", "final_pts",
        gap.alias("rank_gap"), F.when(gap >= 1, "undervalued").when(gap < 0, "overvalued").alias("verdict"),
        (F.col("model_rank") - F.col("final_rank")).alias("model_error"), (F.col("projected_rank") - F.col("final_rank")).alias("provider_error"),
    )


def review_folder(spark: SparkSession, folder: str, aliases: DataFrame, out_dir: str) -> DataFrame:
    """Read a folder of ranking CSV files and lay each run's three lists side by side.

    The review is written to ``out_dir`` as one table per verdict and segment, and returned from there, so the files are read once."""
    review = review_lines(scan_lines(file_lines(files.landed_files(spark, folder))), aliases)
    export_comparison(review, out_dir)
    return sinks.read_partitioned(spark, out_dir, review.schema)


def export_comparison(comparison: DataFrame, path: str) -> None:
    """Write one table per verdict and segment."""
    sinks.report_sink(comparison, path, ["verdict", "segment"])


# ---------------------------------------------------------------------------- evaluation


def evaluated_lines(spark: SparkSession, data_dir: str, aliased: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rankings, finals): model lines (aliased) and projected lines labelled by ``ranking``,
    and the final lines with their rank as ``actual_rank``."""
    lines = scanned(spark, data_dir)
    model = lines.filter(F.col("kind") == "model")
    if aliased:
        model = alias_names(model, tables.name_aliases(spark, data_dir)).drop("original_name", "aliased")
    rankings = model.withColumn("ranking", F.lit("model")).unionByName(
        lines.filter(F.col("kind") == "projected").withColumn("ranking", F.lit("provider"))
    )
    finals = lines.filter(F.col("kind") == "final").select(
        "run", "segment", "player_name", F.col("rank").alias("actual_rank")
    )
    return rankings, finals


def match_to_finals(rankings: DataFrame, finals: DataFrame) -> DataFrame:
    matched = rankings.join(finals, ["run", "segment", "player_name"], "inner")
    return evaluate.with_errors(matched)


def top_n_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and projected lines within their position's cut-off, ranks unchanged."""
    lines = scanned(spark, data_dir).filter(F.col("kind").isin("model", "projected"))
    return evaluate.within_cutoff(lines, CUTOFFS).select("run", "segment", "kind", "rank", "player_name", "fantasy_pts")


def matched_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top lines of the model (aliased) and provider rankings paired with the same player's
    line in the final ranking."""
    rankings, finals = evaluated_lines(spark, data_dir)
    matched = match_to_finals(evaluate.within_cutoff(rankings, CUTOFFS), finals)
    return matched.select("run", "segment", "ranking", "player_name", "rank", "actual_rank", "rank_error", "abs_error")


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    rankings, finals = evaluated_lines(spark, data_dir)
    matched = match_to_finals(evaluate.within_cutoff(rankings, CUTOFFS), finals)
    metrics = evaluate.rank_metrics(matched, ["run", "segment", "ranking"])
    wide = evaluate.side_by_side(metrics, ["run", "segment"], "ranking", ["model", "provider"])
    groups = scanned(spark, data_dir).filter(F.col("kind") == "final").select("run", "season", "segment").distinct()
    out = groups.join(wide, ["run", "segment"], "left")
    for n in ("model", "provider"):
        out = out.withColumn(f"n_matched_{n}", F.coalesce(F.col(f"n_matched_{n}"), F.lit(0)).cast("long"))
    out = evaluate.lift_columns(out, "model", "provider")
    return out.select(
        "run", "season", "segment", "n_matched_model", "mae_model", "rho_model", "n_matched_provider", "mae_provider",
        "rho_provider", "mae_lift", "rho_lift",
    )


def ranking_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank error and Spearman's rho of the model and provider rankings of each run and position
    against the final outcome, and the model's lift over the provider."""
    return _scorecard(spark, data_dir)


def ranking_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest rank misses of each ranking per run and position."""
    rankings, finals = evaluated_lines(spark, data_dir)
    matched = match_to_finals(evaluate.within_cutoff(rankings, CUTOFFS), finals)
    misses = evaluate.largest_misses(matched, ["run", "segment", "ranking"], ["rank", "actual_rank"])
    return misses.select("run", "segment", "ranking", "miss_no", "player_name", "rank", "actual_rank", "rank_error")


def _round_exact(places: int):
    @pandas_udf(T.DoubleType())
    def rounder(values: pd.Series) -> pd.Series:
        # Python's round works on the exact binary value and sends exact halves to even.
        return values.map(lambda v: round(v, places), na_action="ignore").astype("float64")

    return rounder


ROUND_2 = _round_exact(2)
ROUND_3 = _round_exact(3)


def scorecard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard as a short report: upper-case position label, rank-error lift to two
    places and correlations to three. Spark's ``round`` starts from the shortest decimal form of
    a double, so the report rows (one per run and position) are rounded in a vectorised UDF that
    rounds the exact binary value."""
    card = _scorecard(spark, data_dir)
    return card.select(
        "run",
        F.upper("segment").alias("label"),
        ROUND_2("mae_lift").alias("mae_lift"),
        ROUND_3("rho_model").alias("rho_model"),
        ROUND_3("rho_provider").alias("rho_provider"),
        ROUND_3("rho_lift").alias("rho_lift"),
    )


def scorecard_cutoff_sweep(spark: SparkSession, data_dir: str, cutoffs=SWEEP_CUTOFFS) -> DataFrame:
    """Rank error and rho of both rankings for every list length in ``cutoffs``.

    Lines are matched once up to the largest cut-off; each pair is then counted for every
    cut-off at or above its rank, so all lengths come out of one aggregation.
    """
    rankings, finals = evaluated_lines(spark, data_dir)
    longest = max(cutoffs)
    matched = match_to_finals(rankings.filter(F.col("rank") <= F.lit(longest)), finals)
    cut_arr = F.array(*[F.lit(int(c)) for c in cutoffs])
    swept = matched.withColumn("top_n", F.explode(F.filter(cut_arr, lambda c: c >= F.col("rank"))))
    metrics = evaluate.rank_metrics(swept, ["run", "segment", "ranking", "top_n"])
    groups = (
        scanned(spark, data_dir)
        .filter(F.col("kind") == "final")
        .select("run", "segment")
        .distinct()
        .crossJoin(spark.createDataFrame([(r, int(c)) for r in ("model", "provider") for c in cutoffs], "ranking string, top_n int"))
    )
    out = evaluate.complete_metrics(groups, metrics, ["run", "segment", "ranking", "top_n"])
    return out.select("run", "segment", "ranking", F.col("top_n").cast("int"), "n_matched", "mae", "rho")


def name_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, position and list kind: lines whose exact name is missing from the run's final
    ranking, overall and within the cut-off."""
    lines = scanned(spark, data_dir)
    finals = lines.filter(F.col("kind") == "final").select("run", "segment", "player_name").distinct().withColumn("_hit", F.lit(True))
    lists = lines.filter(F.col("kind").isin("model", "projected"))
    flagged = lists.join(finals, ["run", "segment", "player_name"], "left")
    limit = None
    for s, n in CUTOFFS.items():
        limit = F.when(F.col("segment") == s, F.lit(n)) if limit is None else limit.when(F.col("segment") == s, F.lit(n))
    top = F.col("rank") <= limit
    miss = F.col("_hit").isNull()
    agg = flagged.groupBy("run", "segment", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(miss, 1)).alias("n_unmatched"),
        F.count(F.when(top, 1)).alias("n_top"),
        F.count(F.when(top & miss, 1)).alias("n_unmatched_top"),
    )
    return agg.select("run", "segment", "kind", *[F.col(c).cast("long") for c in ("n_lines", "n_unmatched", "n_top", "n_unmatched_top")])


def normalized_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model lines missing from the final ranking by exact name, with the final names of the
    same run and position that share their normal form (case, accents, punctuation, spacing
    and suffix ignored); ``matched_name`` is set when exactly one such name exists."""
    lines = scanned(spark, data_dir)
    finals = lines.filter(F.col("kind") == "final").select("run", "segment", "player_name").distinct()
    model = lines.filter(F.col("kind") == "model").select("run", "segment", "rank", "player_name")
    missing = model.join(finals, ["run", "segment", "player_name"], "left_anti").withColumn("_norm", normal_name("player_name"))
    normal_finals = finals.select("run", "segment", F.col("player_name").alias("_final"), normal_name("player_name").alias("_norm"))
    cands = missing.join(normal_finals, ["run", "segment", "_norm"], "left")
    agg = cands.groupBy("run", "segment", "rank", "player_name").agg(
        F.count_distinct("_final").alias("n_candidates"), F.min("_final").alias("_one")
    )
    return agg.select(
        "run", "segment", "rank", "player_name", F.col("n_candidates").cast("long"),
        F.when(F.col("n_candidates") == 1, F.col("_one")).alias("matched_name"),
    )
