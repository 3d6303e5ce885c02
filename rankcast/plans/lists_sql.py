"""Reference SQL (DuckDB dialect) for the ranked-list jobs in ``lists``."""

from __future__ import annotations

LIST_STATS_SQL = (
    "passing_yards, pass_touchdown, interception, rushing_yards, rush_touchdown, receptions, "
    "receiving_yards, receiving_touchdown, fumble"
)

# Landed lines with run, season, segment, kind and rank taken from the path and line number;
# model names replaced by their current alias; lines of the evaluated rankings; the cut-offs.
LINES_CTE_SQL = r"""
WITH named AS (
    SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS fname FROM ranked_lists
), lines AS (
    SELECT file_path, line_no, regexp_extract(file_path, '^(.*/)', 1) AS run,
           CAST(nullif(regexp_extract(file_path, 'season=(\d+)', 1), '') AS INTEGER) AS season,
           upper(regexp_extract(fname, '^(?:provider_)?(qb|rb|wr|te)_(?:predictions|final)\.csv$', 1)) AS segment,
           CASE WHEN regexp_matches(fname, '^(qb|rb|wr|te)_predictions\.csv$') THEN 'model'
                WHEN regexp_matches(fname, '^provider_(qb|rb|wr|te)_predictions\.csv$') THEN 'projected'
                WHEN regexp_matches(fname, '^provider_(qb|rb|wr|te)_final\.csv$') THEN 'final' END AS kind,
           CAST(line_no AS BIGINT) AS rank, player_name, fantasy_pts,
           passing_yards, pass_touchdown, interception, rushing_yards, rush_touchdown, receptions,
           receiving_yards, receiving_touchdown, fumble
    FROM named
), scanned AS (SELECT * FROM lines WHERE kind IS NOT NULL),
current_alias AS (
    SELECT segment, alias, canonical FROM name_aliases
    QUALIFY row_number() OVER (PARTITION BY segment, alias ORDER BY added_at DESC, canonical) = 1
), aliased AS (
    SELECT s.*, s.player_name AS original_name, coalesce(a.canonical, s.player_name) AS new_name,
           coalesce(a.canonical <> s.player_name, false) AS aliased
    FROM scanned s LEFT JOIN current_alias a ON a.segment = s.segment AND a.alias = s.player_name
    WHERE s.kind = 'model'
), cut(segment, cutoff) AS (VALUES ('QB', 20), ('RB', 50), ('WR', 60), ('TE', 20)),
rankings AS (
    SELECT run, season, segment, 'model' AS ranking, rank, new_name AS player_name, fantasy_pts FROM aliased
    UNION ALL
    SELECT run, season, segment, 'provider', rank, player_name, fantasy_pts FROM scanned WHERE kind = 'projected'
), finals AS (SELECT run, segment, player_name, rank AS actual_rank FROM scanned WHERE kind = 'final'),
pairs AS (
    SELECT r.run, r.segment, r.ranking, r.player_name, r.rank, f.actual_rank,
           r.rank - f.actual_rank AS rank_error, abs(r.rank - f.actual_rank) AS abs_error
    FROM rankings r JOIN cut USING (segment) JOIN finals f USING (run, segment, player_name)
    WHERE r.rank <= cut.cutoff
)
"""

RHO_METRICS_SQL = """
, averaged AS (
    SELECT *,
      rank() OVER (PARTITION BY {g} ORDER BY rank) + (count(*) OVER (PARTITION BY {g}, rank) - 1) / 2.0 AS rx,
      rank() OVER (PARTITION BY {g} ORDER BY actual_rank) + (count(*) OVER (PARTITION BY {g}, actual_rank) - 1) / 2.0 AS ry
    FROM {src}
), metrics AS (
    SELECT {g}, count(*) AS n_matched, avg(abs(rank - actual_rank)) AS mae,
           CASE WHEN count(*) >= 2 AND stddev_pop(rx) * stddev_pop(ry) > 0
                THEN covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rho
    FROM averaged GROUP BY {g}
)
"""

RANKED_LIST_SCAN_SQL = LINES_CTE_SQL + f"""
SELECT run, season, segment, kind, rank, player_name, fantasy_pts, {LIST_STATS_SQL} FROM scanned
"""

RANKED_LIST_CHECKS_SQL = LINES_CTE_SQL + """
, flagged AS (
    SELECT *, coalesce(fantasy_pts > lag(fantasy_pts) OVER (PARTITION BY file_path ORDER BY line_no), false) AS rise
    FROM scanned
)
SELECT file_path, run, segment, kind, count(*) AS n_lines,
       min(line_no) = 1 AND max(line_no) = count(*) AND count(DISTINCT line_no) = count(*) AS gapless,
       NOT bool_or(rise) AS ordered,
       count(*) - count(DISTINCT player_name) AS n_repeated_names,
       count(CASE WHEN fantasy_pts < 0 THEN 1 END) AS n_negative,
       count(CASE WHEN fantasy_pts = 0 THEN 1 END) AS n_zero
FROM flagged GROUP BY file_path, run, segment, kind
"""

LIST_SCORE_CHECK_SQL = LINES_CTE_SQL + """
, scored AS (
    SELECT file_path, line_no, player_name, fantasy_pts,
      CASE WHEN segment = 'QB' THEN
        coalesce(CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END, 0) / 25
        + coalesce(CASE WHEN isnan(pass_touchdown) THEN NULL ELSE pass_touchdown END, 0) * 4
        + coalesce(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END, 0) / 10
        + coalesce(CASE WHEN isnan(rush_touchdown) THEN NULL ELSE rush_touchdown END, 0) * 6
        - coalesce(CASE WHEN isnan(interception) THEN NULL ELSE interception END, 0) * 2
        - coalesce(CASE WHEN isnan(fumble) THEN NULL ELSE fumble END, 0) * 2
      ELSE
        coalesce(CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END, 0) / 10
        + coalesce(CASE WHEN isnan(rush_touchdown) THEN NULL ELSE rush_touchdown END, 0) * 6
        + coalesce(CASE WHEN isnan(receiving_yards) THEN NULL ELSE receiving_yards END, 0) / 10
        + coalesce(CASE WHEN isnan(receiving_touchdown) THEN NULL ELSE receiving_touchdown END, 0) * 6
        + coalesce(CASE WHEN isnan(receptions) THEN NULL ELSE receptions END, 0)
        - coalesce(CASE WHEN isnan(fumble) THEN NULL ELSE fumble END, 0) * 2
      END AS recomputed_pts
    FROM scanned WHERE kind = 'model'
)
SELECT *, fantasy_pts - recomputed_pts AS difference FROM scored WHERE abs(fantasy_pts - recomputed_pts) > 0.01
"""

APPLY_ALIASES_SQL = LINES_CTE_SQL + """
SELECT run, segment, rank, original_name, new_name AS player_name, aliased FROM aliased
"""

ALIAS_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE current_alias AS (
    SELECT segment, alias, canonical FROM name_aliases
    QUALIFY row_number() OVER (PARTITION BY segment, alias ORDER BY added_at DESC, canonical) = 1
), walk(segment, alias, name, hops, path, cyclic) AS (
    SELECT segment, alias, canonical, 1, [alias, canonical], canonical = alias FROM current_alias
    UNION ALL
    SELECT w.segment, w.alias, c.canonical, w.hops + 1, list_append(w.path, c.canonical), list_contains(w.path, c.canonical)
    FROM walk w JOIN current_alias c ON c.segment = w.segment AND c.alias = w.name
    WHERE NOT w.cyclic
), ends AS (
    SELECT w.* FROM walk w
    WHERE w.cyclic OR NOT EXISTS (SELECT 1 FROM current_alias c WHERE c.segment = w.segment AND c.alias = w.name)
)
SELECT segment, alias,
       CASE WHEN bool_or(cyclic) THEN NULL ELSE max(name) END AS resolved,
       CASE WHEN bool_or(cyclic) THEN NULL ELSE CAST(max(hops) AS BIGINT) END AS hops,
       bool_or(cyclic) AS cyclic
FROM ends GROUP BY segment, alias
"""

_COMPARE_SQL = """
, m AS (SELECT run, season, segment, {name} AS player_name, fantasy_pts AS fantasy_pts_model, rank AS model_rank FROM {src}),
p AS (SELECT run, segment, player_name, fantasy_pts AS fantasy_pts_provider, rank AS provider_rank FROM scanned WHERE kind = 'projected')
SELECT m.run, m.season, m.segment, m.player_name, fantasy_pts_model, fantasy_pts_provider, model_rank, provider_rank,
       provider_rank - model_rank AS rank_gap,
       CASE WHEN provider_rank - model_rank >= 1 THEN 'undervalued' ELSE 'overvalued' END AS verdict
FROM m JOIN p USING (run, segment, player_name)
WHERE provider_rank <> model_rank
"""

COMPARE_RANKINGS_SQL = LINES_CTE_SQL + _COMPARE_SQL.format(name="player_name", src="scanned WHERE kind = 'model'")

COMPARE_RANKINGS_ALIASED_SQL = LINES_CTE_SQL + _COMPARE_SQL.format(name="new_name", src="aliased")

VALUATION_HIT_RATE_SQL = COMPARE_RANKINGS_ALIASED_SQL.replace(", m AS (", ", calls AS (WITH m AS (") + """
), gains AS (
    SELECT c.run, c.season, c.segment, c.verdict,
           CASE WHEN verdict = 'undervalued' THEN provider_rank - actual_rank ELSE actual_rank - provider_rank END AS gain
    FROM calls c JOIN finals USING (run, segment, player_name)
), called AS (SELECT run, season, segment, verdict, count(*) AS n_calls FROM calls GROUP BY ALL),
graded AS (
    SELECT run, segment, verdict, count(*) AS n_matched, count(CASE WHEN gain > 0 THEN 1 END) AS n_hits, avg(gain) AS mean_gain
    FROM gains GROUP BY ALL
)
SELECT run, season, segment, verdict, n_calls, coalesce(n_matched, 0) AS n_matched, coalesce(n_hits, 0) AS n_hits,
       n_hits / n_matched AS hit_rate, mean_gain
FROM called LEFT JOIN graded USING (run, segment, verdict)
"""

TOP_N_LISTS_SQL = LINES_CTE_SQL + """
SELECT run, segment, kind, rank, player_name, fantasy_pts
FROM scanned JOIN cut USING (segment) WHERE kind IN ('model', 'projected') AND rank <= cutoff
"""

MATCHED_ACTUALS_SQL = LINES_CTE_SQL + """
SELECT run, segment, ranking, player_name, rank, actual_rank, rank_error, abs_error FROM pairs
"""

RANKING_SCORECARD_SQL = LINES_CTE_SQL + RHO_METRICS_SQL.format(g="run, segment, ranking", src="pairs") + """
, groups AS (SELECT DISTINCT run, season, segment FROM scanned WHERE kind = 'final')
SELECT g.run, g.season, g.segment,
       coalesce(m.n_matched, 0) AS n_matched_model, m.mae AS mae_model, m.rho AS rho_model,
       coalesce(p.n_matched, 0) AS n_matched_provider, p.mae AS mae_provider, p.rho AS rho_provider,
       p.mae - m.mae AS mae_lift, m.rho - p.rho AS rho_lift
FROM groups g
LEFT JOIN metrics m ON m.run = g.run AND m.segment = g.segment AND m.ranking = 'model'
LEFT JOIN metrics p ON p.run = g.run AND p.segment = g.segment AND p.ranking = 'provider'
"""

RANKING_MISSES_SQL = LINES_CTE_SQL + """
SELECT run, segment, ranking, miss_no, player_name, rank, actual_rank, rank_error FROM (
    SELECT *, row_number() OVER (PARTITION BY run, segment, ranking ORDER BY abs_error DESC, rank, actual_rank) AS miss_no
    FROM pairs
) WHERE miss_no <= 5
"""

SCORECARD_CUTOFF_SWEEP_SQL = LINES_CTE_SQL.replace(
    "WHERE r.rank <= cut.cutoff", "WHERE r.rank <= 60"
) + """
, sweep AS (
    SELECT p.*, t.top_n FROM pairs p JOIN (VALUES (10), (20), (30), (40), (50), (60)) t(top_n) ON p.rank <= t.top_n
)
""" + RHO_METRICS_SQL.format(g="run, segment, ranking, top_n", src="sweep") + """
, groups AS (
    SELECT DISTINCT run, segment, r.ranking, CAST(t.top_n AS INTEGER) AS top_n
    FROM scanned, (VALUES ('model'), ('provider')) r(ranking), (VALUES (10), (20), (30), (40), (50), (60)) t(top_n)
    WHERE kind = 'final'
)
SELECT g.run, g.segment, g.ranking, g.top_n, coalesce(m.n_matched, 0) AS n_matched, m.mae, m.rho
FROM groups g LEFT JOIN metrics m USING (run, segment, ranking, top_n)
"""

NAME_MATCH_COVERAGE_SQL = LINES_CTE_SQL + """
, fin AS (SELECT DISTINCT run, segment, player_name FROM scanned WHERE kind = 'final'),
flagged AS (
    SELECT s.run, s.segment, s.kind, s.rank <= c.cutoff AS top, f.player_name IS NULL AS miss
    FROM scanned s LEFT JOIN cut c USING (segment)
    LEFT JOIN fin f ON f.run = s.run AND f.segment = s.segment AND f.player_name = s.player_name
    WHERE s.kind IN ('model', 'projected')
)
SELECT run, segment, kind, count(*) AS n_lines, count(CASE WHEN miss THEN 1 END) AS n_unmatched,
       count(CASE WHEN top THEN 1 END) AS n_top, count(CASE WHEN top AND miss THEN 1 END) AS n_unmatched_top
FROM flagged GROUP BY run, segment, kind
"""

# Normal form: accents stripped, lower case, . ' and right single quote removed, hyphens as
# spaces, white space collapsed, a trailing jr/sr/ii/iii/iv word dropped.
NORMAL_NAME = r"""trim(regexp_replace(regexp_replace(trim(regexp_replace(replace(regexp_replace(lower(strip_accents({c})), '[.''’]', '', 'g'), '-', ' '), '\s+', ' ', 'g')), '\s+(jr|sr|ii|iii|iv)$', ''), '\s+', ' ', 'g'))"""

NORMALIZED_NAME_MATCHES_SQL = LINES_CTE_SQL + """
, fin AS (SELECT DISTINCT run, segment, player_name FROM scanned WHERE kind = 'final'),
missing AS (
    SELECT s.run, s.segment, s.rank, s.player_name, """ + NORMAL_NAME.format(c="s.player_name") + """ AS norm
    FROM scanned s WHERE s.kind = 'model'
      AND NOT EXISTS (SELECT 1 FROM fin f WHERE f.run = s.run AND f.segment = s.segment AND f.player_name = s.player_name)
), nf AS (SELECT run, segment, player_name AS final_name, """ + NORMAL_NAME.format(c="player_name") + """ AS norm FROM fin)
SELECT m.run, m.segment, m.rank, m.player_name, count(DISTINCT nf.final_name) AS n_candidates,
       CASE WHEN count(DISTINCT nf.final_name) = 1 THEN min(nf.final_name) END AS matched_name
FROM missing m LEFT JOIN nf ON nf.run = m.run AND nf.segment = m.segment AND nf.norm = m.norm
GROUP BY m.run, m.segment, m.rank, m.player_name
"""
