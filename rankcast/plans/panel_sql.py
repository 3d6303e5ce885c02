"""Reference SQL (DuckDB dialect) for the panel jobs, used to check them on small tables.

Each constant states in plain SQL what the matching job in ``panel`` returns, over views named
after the landed tables.
"""

from __future__ import annotations

from rankcast.constants import ATTRIBUTES, STATS

# DOUBLE columns of the stat panel, whose NaN values become null.
PANEL_DOUBLES = (
    "draft_round", "draft_pick", "draft_ovr", "birth_year", "age", "height", "weight", "years_exp",
    "passing_yards", "pass_touchdown", "interception", "passer_rating", "comp_pct", "ypa", "rushing_yards",
    "rush_touchdown", "receptions", "receiving_yards", "receiving_touchdown", "td_per_target",
    "team_targets_share", "fumble", "age_at_rookie", "adot",
)
PANEL_COLUMNS = (
    "player_id", "player_name", "position", "season", "season_type", "team", "conference", "division", "college",
    "draft_year", "draft_round", "draft_pick", "draft_ovr", "birth_year", "age", "height", "weight", "years_exp",
    "games_played_season", "games_played_career", "passing_yards", "pass_touchdown", "interception",
    "passer_rating", "comp_pct", "ypa", "rushing_yards", "rush_touchdown", "receptions", "receiving_yards",
    "receiving_touchdown", "td_per_target", "team_targets_share", "fumble", "age_at_rookie", "adot", "loaded_at",
)


def _clean(c: str) -> str:
    if c == "player_name":
        return r"regexp_replace(player_name, '^\s+|\s+$', '', 'g') AS player_name"
    if c in PANEL_DOUBLES:
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


PANEL_FAILS_SQL = """
    coalesce(NOT (season BETWEEN 2006 AND 2025), false)
    OR coalesce(season_type NOT IN ('REG', 'POST'), false)
    OR coalesce(NOT (games_played_season BETWEEN 0 AND 17) OR games_played_career < 0, false)
    OR coalesce(pass_touchdown < 0 OR interception < 0 OR rush_touchdown < 0 OR receptions < 0
                OR receiving_touchdown < 0 OR fumble < 0, false)
"""

# The clean panel, its regular-season rows and their fantasy points, as common table expressions.
PANEL_CTE_SQL = f"""
valid_rows AS (SELECT * FROM player_seasons WHERE NOT ({PANEL_FAILS_SQL})),
current_rows AS (
    SELECT * FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC) = 1
),
panel AS (SELECT {", ".join(_clean(c) for c in PANEL_COLUMNS)} FROM current_rows),
reg AS (SELECT * FROM panel WHERE season_type = 'REG'),
"""

POINTS_SQL = """CASE WHEN position = 'QB' THEN
    coalesce(passing_yards, 0) / 25 + coalesce(pass_touchdown, 0) * 4 + coalesce(rushing_yards, 0) / 10
    + coalesce(rush_touchdown, 0) * 6 - coalesce(interception, 0) * 2 - coalesce(fumble, 0) * 2
  ELSE
    coalesce(rushing_yards, 0) / 10 + coalesce(rush_touchdown, 0) * 6 + coalesce(receiving_yards, 0) / 10
    + coalesce(receiving_touchdown, 0) * 6 + coalesce(receptions, 0) - coalesce(fumble, 0) * 2
  END"""

POINTS_CTE_SQL = f"""
points AS (SELECT *, {POINTS_SQL} AS fantasy_pts FROM panel),
reg_points AS (SELECT * FROM points WHERE season_type = 'REG'),
ranks AS (
    SELECT season, position AS segment, player_id, player_name, fantasy_pts,
           row_number() OVER (PARTITION BY season, position ORDER BY round(fantasy_pts, 2) DESC NULLS LAST, player_id) AS rank
    FROM reg_points WHERE position IN ('QB', 'RB', 'WR', 'TE')
)
"""

WITH_PANEL = "WITH " + PANEL_CTE_SQL + POINTS_CTE_SQL

INGEST_PLAYER_SEASONS_SQL = "WITH " + PANEL_CTE_SQL.rstrip().rstrip(",") + "\nSELECT * FROM panel"

PANEL_QUARANTINE_SQL = """
SELECT player_id, season, season_type, loaded_at,
  CASE WHEN coalesce(NOT (season BETWEEN 2006 AND 2025), false) THEN 'season'
       WHEN coalesce(season_type NOT IN ('REG', 'POST'), false) THEN 'season_type'
       WHEN coalesce(NOT (games_played_season BETWEEN 0 AND 17) OR games_played_career < 0, false) THEN 'games'
       WHEN coalesce(pass_touchdown < 0 OR interception < 0 OR rush_touchdown < 0 OR receptions < 0
                     OR receiving_touchdown < 0 OR fumble < 0, false) THEN 'negative_count' END AS reason
FROM player_seasons
WHERE reason IS NOT NULL
"""

DUPLICATE_SEASON_ROWS_SQL = """
WITH versions AS (SELECT DISTINCT * FROM player_seasons),
keys AS (
    SELECT player_id, season, season_type, count(*) AS n_rows, min(loaded_at) AS first_loaded_at,
           max(loaded_at) AS last_loaded_at
    FROM player_seasons GROUP BY ALL
),
distinct_versions AS (SELECT player_id, season, season_type, count(*) AS n_distinct FROM versions GROUP BY ALL)
SELECT k.player_id, k.season, k.season_type, k.n_rows, d.n_distinct, k.first_loaded_at, k.last_loaded_at
FROM keys k JOIN distinct_versions d
  ON k.player_id = d.player_id AND k.season = d.season AND k.season_type IS NOT DISTINCT FROM d.season_type
WHERE k.n_rows > 1
"""

SEASON_FANTASY_POINTS_SQL = WITH_PANEL + """
SELECT player_id, season, season_type, position, fantasy_pts FROM points
"""

SEASON_POSITION_RANKS_SQL = WITH_PANEL + """
SELECT season, segment, player_id, fantasy_pts, rank FROM ranks
"""

TIED_AVERAGE_RANKS_SQL = WITH_PANEL + """
SELECT season, position AS segment, player_id, fantasy_pts,
       rank() OVER (PARTITION BY season, position ORDER BY round(fantasy_pts, 2) DESC)
       + (count(*) OVER (PARTITION BY season, position, round(fantasy_pts, 2)) - 1) / 2.0 AS avg_rank
FROM reg_points WHERE position IN ('QB', 'RB', 'WR', 'TE')
"""

SEASON_TOP_PLAYERS_SQL = WITH_PANEL + """
SELECT season, segment, rank, player_id, player_name, fantasy_pts FROM ranks WHERE rank <= 10
"""

SEASON_RANK_CHANGES_SQL = WITH_PANEL + """
SELECT r.player_id, r.season, r.segment, r.rank, p.segment AS prev_segment, p.rank AS prev_rank,
       p.rank - r.rank AS rank_change
FROM ranks r LEFT JOIN ranks p ON p.player_id = r.player_id AND p.season = r.season - 1
"""

PLAYER_CAREER_SUMMARY_SQL = WITH_PANEL + """
, best AS (
    SELECT player_id, season AS best_season FROM reg_points
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY round(fantasy_pts, 2) DESC, season) = 1
), last AS (
    SELECT player_id, player_name, position AS last_position FROM reg_points
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC) = 1
), agg AS (
    SELECT player_id, min(season) AS first_season, max(season) AS last_season, count(*) AS n_seasons,
           sum(fantasy_pts) AS career_pts, max(fantasy_pts) AS best_pts
    FROM reg_points GROUP BY player_id
)
SELECT a.player_id, l.player_name, a.first_season, a.last_season, a.n_seasons, a.career_pts, a.best_pts,
       b.best_season, l.last_position
FROM agg a JOIN best b USING (player_id) JOIN last l USING (player_id)
"""

POSITION_CHANGES_SQL = WITH_PANEL + """
, seq AS (
    SELECT player_id, season, position,
           lag(position) OVER (PARTITION BY player_id ORDER BY season) AS from_position
    FROM reg WHERE position IS NOT NULL
)
SELECT player_id, season, from_position, position AS to_position FROM seq
WHERE from_position IS NOT NULL AND from_position <> position
"""

LAG_FEATURES_SQL = WITH_PANEL + "SELECT player_id, season, " + ", ".join(
    f"lag({c}, {k}) OVER (PARTITION BY player_id ORDER BY season) AS lag{k}_{c}" for k in (1, 2, 3) for c in STATS
) + " FROM reg"

ATTRIBUTE_LAG_FEATURES_SQL = WITH_PANEL + "SELECT player_id, season, " + ", ".join(
    f"lag({c}, {k}) OVER (PARTITION BY player_id ORDER BY season) AS lag{k}_{c}" for c in ATTRIBUTES for k in (1, 2, 3)
) + " FROM reg"

CAREER_MAX_TO_DATE_SQL = WITH_PANEL + "SELECT player_id, season, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE max({c}) OVER (PARTITION BY player_id ORDER BY season "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS max_{c}, "
    f"max({c}) OVER (PARTITION BY player_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_{c}"
    for c in ("passing_yards", "rushing_yards", "receiving_yards")
) + " FROM reg"

ORIGIN_DIMENSION_SQL = WITH_PANEL + "SELECT DISTINCT player_id, draft_year FROM reg"

ORIGIN_CONFLICTS_SQL = WITH_PANEL + """
SELECT player_id, count(DISTINCT draft_year) + max(CASE WHEN draft_year IS NULL THEN 1 ELSE 0 END) AS n_values,
       min(draft_year) AS min_draft_year, max(draft_year) AS max_draft_year, bool_or(draft_year IS NULL) AS has_null
FROM reg GROUP BY player_id HAVING n_values > 1
"""

ATTACH_ORIGIN_SQL = WITH_PANEL + """
, origins AS (SELECT DISTINCT player_id, draft_year FROM reg)
SELECT r.player_id, r.season, o.draft_year, CAST(r.season - o.draft_year AS INTEGER) AS tenure
FROM reg r JOIN origins o ON r.player_id = o.player_id
"""

ROLL_FORWARD_SQL = WITH_PANEL + """
, hist AS (
    SELECT *, """ + ", ".join(
    f"lag({c}, 1) OVER w AS p1_{c}, lag({c}, 2) OVER w AS p2_{c}" for c in STATS
) + ", " + ", ".join(
    f"max({c}) OVER (PARTITION BY player_id ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m_{c}"
    for c in ("passing_yards", "rushing_yards", "receiving_yards")
) + """
    FROM reg WHERE season <= 2024 WINDOW w AS (PARTITION BY player_id ORDER BY season)
)
SELECT player_id, season + 1 AS next_season, CAST(2024 - draft_year + 1 AS INTEGER) AS tenure, age + 1 AS age, """ + ", ".join(
    f"{c} AS lag1_{c}, p1_{c} AS lag2_{c}, p2_{c} AS lag3_{c}" for c in STATS
) + ", " + ", ".join(f"m_{c} AS max_{c}" for c in ("passing_yards", "rushing_yards", "receiving_yards")) + """
FROM hist WHERE season = 2024
"""

_HISTORY_POINTS = WITH_PANEL + """
, hp AS (
    SELECT player_id, player_name, position AS segment, season, fantasy_pts AS p0,
           coalesce(lag(fantasy_pts, 1) OVER w, 0) AS p1, coalesce(lag(fantasy_pts, 2) OVER w, 0) AS p2
    FROM reg_points WHERE season <= 2024 WINDOW w AS (PARTITION BY player_id ORDER BY season)
), as_of_rows AS (SELECT * FROM hp WHERE season = 2024 AND segment IN ('QB', 'RB', 'WR', 'TE')),
cand AS (
    SELECT segment, player_id, player_name, 3 * p0 + 2 * p1 + p2 AS score,
           row_number() OVER (PARTITION BY segment ORDER BY round(3 * p0 + 2 * p1 + p2, 2) DESC NULLS LAST, player_id) AS rank
    FROM as_of_rows
), base AS (
    SELECT segment, player_id, player_name, p0 AS score,
           row_number() OVER (PARTITION BY segment ORDER BY round(p0, 2) DESC NULLS LAST, player_id) AS rank
    FROM as_of_rows
), cut(segment, cutoff) AS (VALUES ('QB', 20), ('RB', 50), ('WR', 60), ('TE', 20)),
actual AS (SELECT segment, player_id, rank AS actual_rank FROM ranks WHERE season = 2025),
pairs AS (
    SELECT 'candidate' AS ranking, c.segment, c.player_id, c.rank, a.actual_rank
    FROM cand c JOIN cut USING (segment) JOIN actual a USING (segment, player_id) WHERE c.rank <= cut.cutoff
    UNION ALL
    SELECT 'baseline', b.segment, b.player_id, b.rank, a.actual_rank
    FROM base b JOIN cut USING (segment) JOIN actual a USING (segment, player_id) WHERE b.rank <= cut.cutoff
)
"""

WEIGHTED_HISTORY_RANKING_SQL = _HISTORY_POINTS + "SELECT segment, player_id, player_name, score, rank FROM cand"

LAST_SEASON_RANKING_SQL = _HISTORY_POINTS + "SELECT segment, player_id, player_name, score, rank FROM base"

# Spearman's rho over matched pairs: Pearson correlation of tie-averaged ranks; null for fewer
# than two pairs or a constant side.
RHO_CTE_SQL = """
, averaged AS (
    SELECT *,
      rank() OVER (PARTITION BY {g} ORDER BY rank) + (count(*) OVER (PARTITION BY {g}, rank) - 1) / 2.0 AS rx,
      rank() OVER (PARTITION BY {g} ORDER BY actual_rank) + (count(*) OVER (PARTITION BY {g}, actual_rank) - 1) / 2.0 AS ry
    FROM pairs
), metrics AS (
    SELECT {g}, count(*) AS n_matched, avg(abs(rank - actual_rank)) AS mae,
           CASE WHEN count(*) >= 2 AND stddev_pop(rx) * stddev_pop(ry) > 0
                THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
    FROM averaged GROUP BY {g}
)
"""

HISTORY_SCORECARD_SQL = _HISTORY_POINTS + RHO_CTE_SQL.format(g="segment, ranking") + """
SELECT s.segment,
       coalesce(c.n_matched, 0) AS n_matched_candidate, c.mae AS mae_candidate, c.rho AS rho_candidate,
       coalesce(b.n_matched, 0) AS n_matched_baseline, b.mae AS mae_baseline, b.rho AS rho_baseline,
       b.mae - c.mae AS mae_lift, c.rho - b.rho AS rho_lift
FROM (VALUES ('QB'), ('RB'), ('WR'), ('TE')) s(segment)
LEFT JOIN metrics c ON c.segment = s.segment AND c.ranking = 'candidate'
LEFT JOIN metrics b ON b.segment = s.segment AND b.ranking = 'baseline'
"""

HISTORY_MISSES_SQL = _HISTORY_POINTS + """
SELECT segment, ranking, miss_no, player_id, rank, actual_rank, rank_error FROM (
    SELECT *, rank - actual_rank AS rank_error,
           row_number() OVER (PARTITION BY segment, ranking ORDER BY abs(rank - actual_rank) DESC, rank, player_id) AS miss_no
    FROM pairs
) WHERE miss_no <= 5
"""

PERSISTENCE_BACKTEST_SQL = WITH_PANEL + """
, cut(segment, cutoff) AS (VALUES ('QB', 20), ('RB', 50), ('WR', 60), ('TE', 20)),
pairs AS (
    SELECT p.season AS as_of, p.segment, p.player_id, p.rank, a.rank AS actual_rank
    FROM ranks p JOIN cut USING (segment)
    JOIN ranks a ON a.season = p.season + 1 AND a.segment = p.segment AND a.player_id = p.player_id
    WHERE p.rank <= cut.cutoff AND p.season BETWEEN 2006 AND 2024
)
""" + RHO_CTE_SQL.format(g="as_of, segment") + """
SELECT g.as_of, g.segment, coalesce(m.n_matched, 0) AS n_matched, m.mae, m.rho
FROM (SELECT DISTINCT season AS as_of, segment FROM ranks WHERE season BETWEEN 2006 AND 2024) g
LEFT JOIN metrics m USING (as_of, segment)
"""

EMPTY_COLUMNS_SQL = WITH_PANEL + """
SELECT column_name FROM (
    UNPIVOT (SELECT """ + ", ".join(
    (f"count(CASE WHEN NOT isnan({c}) THEN 1 END) AS {c}" if c in PANEL_DOUBLES else f"count({c}) AS {c}")
    for c in PANEL_COLUMNS
) + """ FROM reg) ON COLUMNS(*) INTO NAME column_name VALUE n
) WHERE n = 0
"""

MERGE_SEASON_CORRECTIONS_SQL = """
WITH valid_rows AS (SELECT * FROM player_seasons WHERE NOT (""" + PANEL_FAILS_SQL + """)),
old AS (
    SELECT * FROM valid_rows WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC) = 1
), new AS (
    SELECT * FROM valid_rows WHERE loaded_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY player_id, season, season_type ORDER BY loaded_at DESC) = 1
), old_c AS (SELECT """ + ", ".join(_clean(c) for c in PANEL_COLUMNS) + """ FROM old),
new_c AS (SELECT """ + ", ".join(_clean(c) for c in PANEL_COLUMNS) + """ FROM new)
SELECT n.player_id, n.season, n.season_type, n.loaded_at,
  CASE WHEN o.player_id IS NULL THEN 'insert'
       WHEN """ + " AND ".join(
    f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in PANEL_COLUMNS if c not in ("player_id", "season", "season_type", "loaded_at")
) + """ THEN 'same' ELSE 'update' END AS action
FROM new_c n LEFT JOIN old_c o ON n.player_id = o.player_id AND n.season = o.season AND n.season_type = o.season_type
"""
