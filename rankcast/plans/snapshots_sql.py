"""Reference SQL (DuckDB dialect) for the snapshot jobs in ``snapshots`` and ``streaming``."""

from __future__ import annotations

SNAPSHOT_FAILS_SQL = r"""
    (player_name IS NULL OR regexp_replace(player_name, '^\s+|\s+$', '', 'g') = '')
    OR coalesce(position NOT IN ('QB', 'RB', 'WR', 'TE', 'K', 'D/ST'), false)
    OR coalesce(ingested_at < fetched_at, false)
"""

# Valid records once per record id, current record per player key, the as-of-1-September
# projection state, and both rankings.
RECORDS_CTE_SQL = r"""
WITH records AS (
    SELECT record_id, league_id, season, fetched_at, ingested_at, provider_player_id,
           regexp_replace(player_name, '^\s+|\s+$', '', 'g') AS player_name, position, pro_team, injury_status,
           percent_owned,
           CASE WHEN isnan(projected_total_points) THEN NULL ELSE projected_total_points END AS projected_total_points,
           CASE WHEN isnan(total_points) THEN NULL ELSE total_points END AS total_points
    FROM free_agent_snapshots WHERE NOT (""" + SNAPSHOT_FAILS_SQL + r""")
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) = 1
), latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY league_id, season, provider_player_id ORDER BY fetched_at DESC, record_id DESC) = 1
), preseason AS (
    SELECT * FROM records WHERE fetched_at <= make_timestamptz(season, 9, 1, 0, 0, 0, 'UTC')
    QUALIFY row_number() OVER (PARTITION BY league_id, season, provider_player_id ORDER BY fetched_at DESC, record_id DESC) = 1
), projected AS (
    SELECT league_id, season, position AS segment,
           row_number() OVER (PARTITION BY league_id, season, position ORDER BY projected_total_points DESC NULLS LAST, provider_player_id) AS rank,
           provider_player_id, player_name, projected_total_points AS fantasy_pts
    FROM preseason WHERE position IN ('QB', 'RB', 'WR', 'TE')
), final AS (
    SELECT league_id, season, position AS segment,
           row_number() OVER (PARTITION BY league_id, season, position ORDER BY total_points DESC NULLS LAST, provider_player_id) AS rank,
           provider_player_id, player_name, total_points AS fantasy_pts
    FROM latest WHERE position IN ('QB', 'RB', 'WR', 'TE')
), live_projected AS (
    SELECT league_id, season, position AS segment,
           row_number() OVER (PARTITION BY league_id, season, position ORDER BY projected_total_points DESC NULLS LAST, provider_player_id) AS rank,
           provider_player_id, player_name, projected_total_points AS fantasy_pts
    FROM latest WHERE position IN ('QB', 'RB', 'WR', 'TE')
), cut(segment, cutoff) AS (VALUES ('QB', 20), ('RB', 50), ('WR', 60), ('TE', 20))
"""

RECORD_COLUMNS_SQL = (
    "record_id, league_id, season, fetched_at, ingested_at, provider_player_id, player_name, position, pro_team, "
    "injury_status, percent_owned, projected_total_points, total_points"
)

INGEST_PROVIDER_SNAPSHOTS_SQL = RECORDS_CTE_SQL + f"SELECT {RECORD_COLUMNS_SQL} FROM records"

SNAPSHOT_QUARANTINE_SQL = r"""
SELECT DISTINCT record_id,
  CASE WHEN player_name IS NULL OR regexp_replace(player_name, '^\s+|\s+$', '', 'g') = '' THEN 'name'
       WHEN coalesce(position NOT IN ('QB', 'RB', 'WR', 'TE', 'K', 'D/ST'), false) THEN 'position'
       WHEN coalesce(ingested_at < fetched_at, false) THEN 'time' END AS reason
FROM free_agent_snapshots WHERE reason IS NOT NULL
"""

LATEST_SNAPSHOT_PER_PLAYER_SQL = RECORDS_CTE_SQL + f"SELECT {RECORD_COLUMNS_SQL} FROM latest"

STREAM_SNAPSHOT_LATEST_SQL = LATEST_SNAPSHOT_PER_PLAYER_SQL

PROJECTED_RANKING_SQL = RECORDS_CTE_SQL + "SELECT * FROM projected"

FINAL_RANKING_SQL = RECORDS_CTE_SQL + "SELECT * FROM final"

STREAM_FINAL_RANKING_SQL = FINAL_RANKING_SQL

STREAM_PROJECTED_RANKING_SQL = RECORDS_CTE_SQL + "SELECT * FROM live_projected"

LEAGUE_DRAFT_BOARD_SQL = RECORDS_CTE_SQL + """
, baselines AS (
    SELECT league_id, season, segment, coalesce(max(CASE WHEN rank = cutoff THEN fantasy_pts END), min(fantasy_pts)) AS baseline
    FROM projected JOIN cut USING (segment) GROUP BY ALL
)
SELECT league_id, season,
       row_number() OVER (PARTITION BY league_id, season ORDER BY fantasy_pts - baseline DESC NULLS LAST, segment, rank) AS board_rank,
       segment, rank AS position_rank, provider_player_id, player_name, fantasy_pts, fantasy_pts - baseline AS value
FROM projected JOIN baselines USING (league_id, season, segment)
"""

PROJECTION_MOVEMENT_SQL = RECORDS_CTE_SQL + """
, moves AS (
    SELECT league_id, season, provider_player_id, count(*) AS n_fetches,
           arg_min(fetched_at, (fetched_at, record_id)) AS first_fetched_at,
           arg_min(projected_total_points, (fetched_at, record_id)) AS first_projection,
           arg_max(fetched_at, (fetched_at, record_id)) AS last_fetched_at,
           arg_max(projected_total_points, (fetched_at, record_id)) AS last_projection
    FROM records WHERE projected_total_points IS NOT NULL GROUP BY ALL
)
SELECT *, last_projection - first_projection AS change FROM moves
"""

PROJECTION_TOP_MOVERS_SQL = PROJECTION_MOVEMENT_SQL.replace(
    "SELECT *, last_projection - first_projection AS change FROM moves",
    """, changes AS (SELECT *, last_projection - first_projection AS change FROM moves WHERE last_projection <> first_projection)
SELECT league_id, season, direction, mover_no, provider_player_id, change FROM (
    SELECT *, CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction,
           row_number() OVER (PARTITION BY league_id, season, change > 0 ORDER BY abs(change) DESC, provider_player_id) AS mover_no
    FROM changes
) WHERE mover_no <= 10""",
)

PROJECTION_SURPRISES_SQL = RECORDS_CTE_SQL + """
SELECT p.league_id, p.season, p.segment, p.provider_player_id, f.player_name, p.rank AS projected_rank,
       f.rank AS final_rank, p.rank - f.rank AS rank_gap,
       CASE WHEN p.rank - f.rank >= 1 THEN 'outperformed' ELSE 'underperformed' END AS verdict
FROM projected p JOIN final f USING (league_id, season, segment, provider_player_id)
WHERE p.rank <> f.rank
"""

PROVIDER_PROJECTION_SCORECARD_SQL = RECORDS_CTE_SQL + """
, pairs AS (
    SELECT p.league_id, p.season, p.segment, p.rank, f.rank AS actual_rank
    FROM projected p JOIN cut USING (segment) JOIN final f USING (league_id, season, segment, provider_player_id)
    WHERE p.rank <= cut.cutoff
), averaged AS (
    SELECT *,
      rank() OVER (PARTITION BY league_id, season, segment ORDER BY rank)
        + (count(*) OVER (PARTITION BY league_id, season, segment, rank) - 1) / 2.0 AS rx,
      rank() OVER (PARTITION BY league_id, season, segment ORDER BY actual_rank)
        + (count(*) OVER (PARTITION BY league_id, season, segment, actual_rank) - 1) / 2.0 AS ry
    FROM pairs
), metrics AS (
    SELECT league_id, season, segment, count(*) AS n_matched, avg(abs(rank - actual_rank)) AS mae,
           CASE WHEN count(*) >= 2 AND stddev_pop(rx) * stddev_pop(ry) > 0
                THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
    FROM averaged GROUP BY ALL
)
SELECT g.league_id, g.season, g.segment, coalesce(m.n_matched, 0) AS n_matched, m.mae, m.rho
FROM (SELECT DISTINCT league_id, season, segment FROM projected) g LEFT JOIN metrics m USING (league_id, season, segment)
"""

LEAGUE_SNAPSHOT_SUMMARY_SQL = RECORDS_CTE_SQL + """
SELECT r.league_id, r.season, l.league_name, l.scoring_format, count(*) AS n_records,
       count(DISTINCT r.fetched_at) AS n_fetches, count(DISTINCT r.provider_player_id) AS n_players,
       min(r.fetched_at) AS first_fetch, max(r.fetched_at) AS last_fetch,
       count(CASE WHEN r.ingested_at > r.fetched_at + INTERVAL 1 HOUR THEN 1 END) AS n_late
FROM records r LEFT JOIN leagues l ON l.league_id = r.league_id
GROUP BY r.league_id, r.season, l.league_name, l.scoring_format
"""

STREAM_DAILY_FETCH_VOLUME_SQL = r"""
WITH valid AS (
    SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day FROM free_agent_snapshots
    WHERE NOT (""" + SNAPSHOT_FAILS_SQL + r""")
)
SELECT league_id, fetch_day, count(DISTINCT record_id) AS n_records, count(DISTINCT provider_player_id) AS n_players
FROM valid
WHERE timezone('UTC', ingested_at) <= CAST(fetch_day + 1 AS TIMESTAMP) + INTERVAL 48 HOUR
GROUP BY league_id, fetch_day
"""

PROJECTION_SKILL_BY_MONTH_SQL = RECORDS_CTE_SQL + """
, pairs AS (
    SELECT r.season, r.position AS segment, CAST(date_trunc('month', r.fetched_at) AS DATE) AS month, r.projected_total_points AS x, f.fantasy_pts AS y
    FROM records r JOIN final f USING (league_id, season, provider_player_id)
    WHERE r.position IN ('QB', 'RB', 'WR', 'TE') AND x IS NOT NULL AND y IS NOT NULL
), averaged AS (
    SELECT *,
      rank() OVER (PARTITION BY season, segment, month ORDER BY x) + (count(*) OVER (PARTITION BY season, segment, month, x) - 1) / 2.0 AS rx,
      rank() OVER (PARTITION BY season, segment, month ORDER BY y) + (count(*) OVER (PARTITION BY season, segment, month, y) - 1) / 2.0 AS ry
    FROM pairs
)
SELECT season, segment, month, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(rx) * stddev_pop(ry) > 0
            THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
FROM averaged GROUP BY season, segment, month
"""

PLAYER_STATUS_HISTORY_SQL = RECORDS_CTE_SQL + """
, counted AS (
    SELECT season, provider_player_id, fetched_at, pro_team, upper(injury_status) AS injury_status FROM records
    QUALIFY row_number() OVER (PARTITION BY season, provider_player_id, fetched_at ORDER BY record_id DESC) = 1
), changes AS (
    SELECT *, row_number() OVER w = 1 OR pro_team IS DISTINCT FROM lag(pro_team) OVER w
              OR injury_status IS DISTINCT FROM lag(injury_status) OVER w AS changed
    FROM counted WINDOW w AS (PARTITION BY season, provider_player_id ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY season, provider_player_id ORDER BY fetched_at) AS spell FROM changes
), spells AS (
    SELECT season, provider_player_id, min(fetched_at) AS valid_from, any_value(pro_team) AS pro_team,
           any_value(injury_status) AS injury_status, count(*) AS n_records
    FROM numbered GROUP BY season, provider_player_id, spell
)
SELECT season, provider_player_id, valid_from,
       lead(valid_from) OVER (PARTITION BY season, provider_player_id ORDER BY valid_from) AS valid_to,
       pro_team, injury_status, n_records
FROM spells
"""
