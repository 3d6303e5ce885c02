"""Invented rankings with hand-worked comparisons, rank errors and correlations."""

import pytest
from pyspark.sql import functions as F

from rankcast.operators import evaluate
from rankcast.plans.lists import compare_lines, match_to_finals


def lines(spark, names, kind):
    rows = [("r/", 2024, "WR", kind, i + 1, n, float(100 - i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "run string, season int, segment string, kind string, rank bigint, player_name string, fantasy_pts double")


CAND = ["a", "b", "c", "a", "x", "d"]
BASE = ["b", "a", "c", "d", "e"]
ACTUAL = ["c", "a", "e", "d", "b"]


def test_compare_keeps_duplicates_and_drops_ties(spark):
    out = compare_lines(lines(spark, CAND, "model"), lines(spark, BASE, "projected")).collect()
    got = sorted((r.player_name, r.model_rank, r.rank_gap, r.verdict) for r in out)
    assert got == [("a", 1, 1, "undervalued"), ("a", 4, -2, "overvalued"), ("b", 2, -1, "overvalued"), ("d", 6, -2, "overvalued")]
    swapped = compare_lines(lines(spark, BASE, "model"), lines(spark, CAND, "projected")).collect()
    assert sorted(-r.rank_gap for r in swapped) == sorted(r.rank_gap for r in out)


def _metrics(spark, names, n=5):
    ranking = lines(spark, names, "model").filter(F.col("rank") <= n).withColumn("ranking", F.lit("m"))
    finals = lines(spark, ACTUAL, "final").select("run", "segment", "player_name", F.col("rank").alias("actual_rank"))
    matched = match_to_finals(ranking, finals)
    return matched, evaluate.rank_metrics(matched, ["run", "segment"]).first()


def test_scorecard_values(spark):
    matched, cand = _metrics(spark, CAND)
    assert cand.n_matched == 4 and cand.mae == pytest.approx(2.0) and cand.rho == pytest.approx(-0.316228, abs=1e-6)
    _, base = _metrics(spark, BASE)
    assert base.n_matched == 5 and base.mae == pytest.approx(1.6) and base.rho == pytest.approx(-0.2)
    miss = evaluate.largest_misses(matched, ["run", "segment"], ["rank", "actual_rank"]).orderBy("miss_no").first()
    assert (miss.player_name, miss.rank_error) == ("b", -3)


def test_identical_ranking_is_perfect(spark):
    _, m = _metrics(spark, ACTUAL)
    assert m.mae == 0.0 and m.rho == pytest.approx(1.0)


def test_degenerate_correlation_is_null(spark):
    one = spark.createDataFrame([("g", 1, 3)], "g string, rank bigint, actual_rank bigint")
    assert evaluate.rank_metrics(one, ["g"]).first().rho is None
    flat = spark.createDataFrame([("g", 1, 3), ("g", 2, 3)], "g string, rank bigint, actual_rank bigint")
    assert evaluate.rank_metrics(flat, ["g"]).first().rho is None
