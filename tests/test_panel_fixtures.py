"""Small invented panels with known answers for cleaning, scoring and history features."""

import datetime as dt

from rankcast.functions.scoring import fantasy_points
from rankcast.operators import cleaning, history
from rankcast.sources.tables import PLAYER_SEASONS

BASE = dict.fromkeys(PLAYER_SEASONS.names)


def row(**kw):
    r = dict(BASE)
    r.update(games_played_season=10, games_played_career=10, loaded_at=dt.datetime(2020, 1, 1))
    r.update(kw)
    return r


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n in PLAYER_SEASONS.names) for r in rows], PLAYER_SEASONS)


def test_clean_panel_keeps_latest_valid_version(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        row(player_id="a", player_name=" Al ", season=2020, season_type="REG", passing_yards=100.0, loaded_at=t1),
        row(player_id="a", player_name=" Al ", season=2020, season_type="REG", passing_yards=100.0, loaded_at=t1),
        row(player_id="a", player_name="Al", season=2020, season_type="REG", passing_yards=150.0, loaded_at=t2),
        # A later correction that breaks a rule is quarantined, so the valid version stays.
        row(player_id="b", player_name="Bo", season=2021, season_type="REG", receptions=3.0, loaded_at=t1),
        row(player_id="b", player_name="Bo", season=2021, season_type="REG", receptions=-1.0, loaded_at=t2),
        row(player_id="c", player_name="Cy", season=2030, season_type="REG", loaded_at=t1),
        row(player_id="d", player_name="Di", season=2019, season_type="reg", loaded_at=t1),
        row(player_id="e", player_name="Ed", season=2019, season_type="POST", comp_pct=float("nan"), loaded_at=t1),
    ]
    raw = frame(spark, rows)
    clean = {(r.player_id, r.season_type): r for r in cleaning.clean_panel(raw).collect()}
    assert set(clean) == {("a", "REG"), ("b", "REG"), ("e", "POST")}
    assert clean[("a", "REG")].passing_yards == 150.0 and clean[("a", "REG")].player_name == "Al"
    assert clean[("b", "REG")].receptions == 3.0
    assert clean[("e", "POST")].comp_pct is None
    reasons = {r.player_id: r.reason for r in cleaning.quarantine(raw, cleaning.panel_rules(), ["player_id"]).collect()}
    assert reasons == {"b": "negative_count", "c": "season", "d": "season_type"}


def test_points_per_position(spark):
    df = spark.createDataFrame(
        [("QB", 250.0, 2.0, 30.0, 1.0, 1.0, 1.0, None, None, None), ("WR", None, None, 80.0, 1.0, None, 1.0, 40.0, 1.0, 5.0),
         (None, None, None, 80.0, 1.0, None, 1.0, 40.0, 1.0, float("nan"))],
        "position string, passing_yards double, pass_touchdown double, rushing_yards double, rush_touchdown double, "
        "interception double, fumble double, receiving_yards double, receiving_touchdown double, receptions double",
    )
    pts = [r[0] for r in df.select(fantasy_points("position")).collect()]
    assert pts == [23.0, 27.0, 22.0]


def _f1(spark):
    # entity 1 skips 2014-2023 and has a POST row that must not feed its history; entity 2 has
    # no draft year; 'blank' is always null.
    rows = [
        row(player_id="1", player_name="One", position="WR", season=2011, season_type="REG", draft_year=2010, receiving_yards=100.0),
        row(player_id="1", player_name="One", position="WR", season=2012, season_type="REG", draft_year=2010, receiving_yards=300.0),
        row(player_id="1", player_name="One", position="WR", season=2013, season_type="REG", draft_year=2010, receiving_yards=None),
        row(player_id="1", player_name="One", position="WR", season=2013, season_type="POST", draft_year=2010, receiving_yards=999.0),
        row(player_id="1", player_name="One", position="WR", season=2024, season_type="REG", draft_year=2010, receiving_yards=200.0),
        row(player_id="2", player_name="Two", position="WR", season=2024, season_type="REG", draft_year=None, receiving_yards=50.0),
    ]
    return cleaning.regular_season(cleaning.clean_panel(frame(spark, rows)))


def test_lags_and_running_max(spark):
    reg = _f1(spark)
    out = {
        (r.player_id, r.season): r
        for r in reg.select("player_id", "season", *history.lag_columns(["receiving_yards"]), *history.running_max_columns(["receiving_yards"])).collect()
    }
    r13, r24 = out[("1", 2013)], out[("1", 2024)]
    assert (r13.lag1_receiving_yards, r13.lag2_receiving_yards, r13.lag3_receiving_yards) == (300.0, 100.0, None)
    assert (r24.lag1_receiving_yards, r24.lag2_receiving_yards, r24.lag3_receiving_yards) == (None, 300.0, 100.0)
    assert r13.max_receiving_yards is None and r13.prior_max_receiving_yards == 300.0
    assert r24.max_receiving_yards == 300.0 and r24.prior_max_receiving_yards == 300.0
    assert out[("2", 2024)].prior_max_receiving_yards is None


def test_attach_origins_multiplies_conflicts(spark):
    df = spark.createDataFrame(
        [("p", 2020, 2018), ("p", 2021, None), ("q", 2020, 2019), ("q", 2021, 2019)], "player_id string, season int, draft_year int"
    )
    out = history.attach_origins(df).collect()
    assert len(out) == 6
    got = sorted(((r.season, r.draft_year, r.tenure) for r in out if r.player_id == "p"), key=str)
    assert got == sorted([(2020, 2018, 2), (2020, None, None), (2021, 2018, 3), (2021, None, None)], key=str)


def test_drop_empty_and_fill_missing(spark):
    df = spark.createDataFrame(
        [("a", 1.0, None, None, float("nan")), ("b", None, None, "x", None)],
        "k string, v double, blank double, s string, n double",
    )
    kept = history.drop_empty_columns(df)
    assert kept.columns == ["k", "v", "s"]
    filled = history.fill_missing(kept, 0.0).orderBy("k").collect()
    assert [(r.v, r.s) for r in filled] == [(1.0, None), (0.0, "x")]
