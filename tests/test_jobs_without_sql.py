"""Jobs whose output is approximate, learned or rounded, checked against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from rankcast.plans import lists, panel, snapshots


def test_points_quantiles_within_rank_distance(spark, sf001):
    got = {(r.season, r.segment): r for r in panel.approx_points_quantiles(spark, sf001).collect()}
    pts = panel.season_position_ranks(spark, sf001).groupBy("season", "segment").agg(F.sort_array(F.collect_list("fantasy_pts")).alias("v")).collect()
    assert len(pts) == len(got)
    for r in pts:
        vals, g = r.v, got[(r.season, r.segment)]
        n = len(vals)
        assert g.n == n
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == est]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_free_agents_within_five_percent(spark, sf001):
    est = {(r.league_id, r.season): r.approx_players for r in snapshots.approx_distinct_free_agents(spark, sf001).collect()}
    exact = snapshots.valid_records(spark, sf001).groupBy("league_id", "season").agg(F.countDistinct("provider_player_id").alias("n")).collect()
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.league_id, r.season)] - r.n) <= 0.05 * r.n


def test_scorecard_report_rounds_exact_binary_half_even(spark, sf001):
    card = {(r.run, r.segment): r for r in lists.ranking_scorecard(spark, sf001).collect()}
    for r in lists.scorecard_report(spark, sf001).collect():
        c = card[(r.run, r.label)]
        for got, raw, places in ((r.mae_lift, c.mae_lift, 2), (r.rho_model, c.rho_model, 3), (r.rho_provider, c.rho_provider, 3), (r.rho_lift, c.rho_lift, 3)):
            assert got == (None if raw is None else round(raw, places))
