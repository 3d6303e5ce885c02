"""Reference SQL (DuckDB dialect) for the deterministic parts of the forecasting jobs."""

from __future__ import annotations

from rankcast.plans.panel_sql import WITH_PANEL

# Training rows: regular-season rows up to 2024 of the four positions, once per recorded draft
# year of the player; targets are the season's stats with missing values as 0.
SEGMENT_MEAN_FORECAST_SQL = WITH_PANEL + """
, hist AS (SELECT * FROM reg WHERE season <= 2024),
origins AS (SELECT DISTINCT player_id, draft_year FROM hist),
rows AS (SELECT h.* FROM hist h JOIN origins o ON o.player_id = h.player_id WHERE h.position IN ('QB', 'RB', 'WR', 'TE')),
targets(segment, target) AS (VALUES
    ('QB', 'passing_yards'), ('QB', 'rushing_yards'), ('QB', 'rush_touchdown'), ('QB', 'pass_touchdown'),
    ('QB', 'interception'), ('QB', 'fumble'),
    ('RB', 'receiving_yards'), ('RB', 'rushing_yards'), ('RB', 'rush_touchdown'), ('RB', 'receptions'),
    ('RB', 'receiving_touchdown'), ('RB', 'fumble'),
    ('WR', 'receiving_yards'), ('WR', 'rushing_yards'), ('WR', 'rush_touchdown'), ('WR', 'receptions'),
    ('WR', 'receiving_touchdown'), ('WR', 'fumble'),
    ('TE', 'receiving_yards'), ('TE', 'rushing_yards'), ('TE', 'rush_touchdown'), ('TE', 'receptions'),
    ('TE', 'receiving_touchdown'), ('TE', 'fumble')),
long AS (
    UNPIVOT (SELECT position AS segment, """ + ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in (
        "passing_yards", "pass_touchdown", "interception", "rushing_yards", "rush_touchdown", "receptions",
        "receiving_yards", "receiving_touchdown", "fumble")
) + """ FROM rows) ON COLUMNS(* EXCLUDE (segment)) INTO NAME target VALUE v
)
SELECT t.segment, t.target, count(*) AS n_rows, avg(v) AS mean_value
FROM long JOIN targets t USING (segment, target) GROUP BY t.segment, t.target
"""
