WITH sums AS (
    SELECT match_id, team_id, count(*) AS player_rows, sum(metres_carried) AS metres_carried,
        sum(conversion_goals)::BIGINT AS conversions, sum(drop_goals_converted)::BIGINT AS drop_goals,
        sum(COLUMNS([
            'tries', 'penalty_goals', 'red_cards', 'yellow_cards', 'line_breaks', 'carries', 'kicks',
            'dominant_tackles', 'tackles_made', 'tackles_missed', 'turnovers_won', 'rucks_won', 'clean_breaks',
            'lineouts_won', 'passes', 'penalties_conceded', 'tackles', 'total_lineouts', 'try_assists', 'offloads'
        ]))::BIGINT
    FROM distinct_player_rows GROUP BY match_id, team_id
),
figures AS (
    SELECT match_id, team_id, 0::BIGINT AS player_rows, * EXCLUDE (match_id, team_id, players, landed_at)
    FROM current_team_stats
    UNION ALL BY NAME
    SELECT * FROM sums
),
best AS (
    SELECT kept_match_id, if(player_rows > 0, 'players', if(is_kept, 'own', 'twin')) AS origin, figures.*
    FROM figures JOIN dedupe_fixtures USING (match_id)
    QUALIFY row_number() OVER (PARTITION BY kept_match_id, team_id ORDER BY player_rows > 0, NOT is_kept, match_id) = 1
)
SELECT s.match_id, side, source_team_id, slug AS team_id, coalesce(origin, 'none') AS origin,
    best.match_id AS from_match_id, coalesce(player_rows, 0) AS player_rows,
    best.* EXCLUDE (kept_match_id, origin, match_id, team_id, player_rows)
FROM listed_sides s LEFT JOIN best ON kept_match_id = s.match_id AND best.team_id = source_team_id
