"""Reference SQL (DuckDB dialect) for the crosswalk jobs in ``crosswalk``."""

from __future__ import annotations

from rankcast.plans.lists_sql import NORMAL_NAME
from rankcast.plans.panel_sql import WITH_PANEL
from rankcast.plans.snapshots_sql import RECORDS_CTE_SQL

XREF_CONFLICTS_SQL = """
SELECT provider_player_id, count(DISTINCT player_id) AS n_players, min(player_id) AS min_player_id,
       max(player_id) AS max_player_id
FROM player_xref WHERE provider_player_id IS NOT NULL
GROUP BY provider_player_id HAVING count(DISTINCT player_id) > 1
"""

UNLINKED_PROVIDER_PLAYERS_SQL = RECORDS_CTE_SQL + """
, loose AS (
    SELECT * FROM records r WHERE position IN ('QB', 'RB', 'WR', 'TE')
      AND provider_player_id NOT IN (SELECT provider_player_id FROM player_xref WHERE provider_player_id IS NOT NULL)
)
SELECT provider_player_id, player_name, position, count(*) OVER (PARTITION BY provider_player_id) AS n_records
FROM loose
QUALIFY row_number() OVER (PARTITION BY provider_player_id ORDER BY fetched_at DESC, record_id DESC) = 1
"""

POINTS_RECONCILIATION_SQL = (
    WITH_PANEL
    + ", "
    + RECORDS_CTE_SQL.replace("WITH records AS", "records AS", 1)
    + """
, provider AS (
    SELECT provider_player_id, season, total_points AS provider_pts
    FROM records WHERE season BETWEEN 2023 AND 2025
    QUALIFY row_number() OVER (PARTITION BY provider_player_id, season ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT p.player_id, x.provider_player_id, p.season, p.fantasy_pts AS panel_pts, v.provider_pts,
       v.provider_pts - p.fantasy_pts AS difference
FROM reg_points p JOIN player_xref x ON x.player_id = p.player_id AND x.provider_player_id IS NOT NULL
JOIN provider v ON v.provider_player_id = x.provider_player_id AND v.season = p.season
WHERE p.season BETWEEN 2023 AND 2025
"""
)

ALIAS_CANDIDATES_SQL = WITH_PANEL + """
, latest_name AS (
    SELECT player_id, player_name AS panel_name FROM panel
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, season_type = 'REG' DESC) = 1
)
SELECT l.player_id, l.panel_name, x.provider_name, lower(l.panel_name) = lower(x.provider_name) AS same_ignoring_case,
       EXISTS (SELECT 1 FROM name_aliases a WHERE a.alias = l.panel_name AND a.canonical = x.provider_name) AS has_alias
FROM latest_name l JOIN player_xref x ON x.player_id = l.player_id
WHERE x.provider_name IS NOT NULL AND x.provider_name <> l.panel_name
"""

SUGGEST_PLAYER_LINKS_SQL = (
    WITH_PANEL
    + ", "
    + RECORDS_CTE_SQL.replace("WITH records AS", "records AS", 1)
    + """
, linked AS (SELECT player_id, provider_player_id FROM player_xref WHERE provider_player_id IS NOT NULL),
latest_name AS (
    SELECT player_id, player_name AS panel_name, CASE position WHEN 'FB' THEN 'RB' ELSE position END AS position FROM panel
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season DESC, season_type = 'REG' DESC) = 1
), ours AS (
    SELECT *, """ + NORMAL_NAME.format(c="panel_name") + """ AS own_form FROM latest_name
    WHERE player_id NOT IN (SELECT player_id FROM linked)
), theirs AS (
    SELECT provider_player_id, player_name AS provider_name, position AS provider_position, """ + NORMAL_NAME.format(c="player_name") + """ AS form
    FROM records WHERE position IN ('QB', 'RB', 'WR', 'TE') AND provider_player_id NOT IN (SELECT provider_player_id FROM linked)
    QUALIFY row_number() OVER (PARTITION BY provider_player_id ORDER BY fetched_at DESC, record_id DESC) = 1
), near AS (
    SELECT *, levenshtein(own_form, form)::INT AS distance FROM ours JOIN theirs ON position = provider_position
    WHERE own_form <> '' AND form <> '' AND levenshtein(own_form, form) <= 2
)
SELECT player_id, provider_player_id, panel_name, provider_name, position, distance FROM near a
WHERE NOT EXISTS (SELECT 1 FROM near b WHERE b.player_id = a.player_id AND b.provider_player_id <> a.provider_player_id AND b.distance <= a.distance)
  AND NOT EXISTS (SELECT 1 FROM near b WHERE b.provider_player_id = a.provider_player_id AND b.player_id <> a.player_id AND b.distance <= a.distance)
"""
)
