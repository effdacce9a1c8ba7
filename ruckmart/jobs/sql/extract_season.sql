WITH stored AS (
    SELECT 'match_details' AS table_name, match_id, NULL AS player_id FROM season_matches
    UNION ALL SELECT 'team_stats', match_id, NULL FROM season_team_stats
    UNION ALL SELECT 'player_stats', match_id, player_id FROM season_player_stats
),
absent AS (
    SELECT 'match_details' AS table_name, count(*) AS missing FROM scope_decisions WHERE decision = 'no_details'
    UNION ALL SELECT 'team_stats', count(*) FROM season_participants ANTI JOIN team_stats USING (team_id)
    UNION ALL SELECT 'player_stats', count(*) FROM season_roster WHERE NOT has_history
)
SELECT table_name, count(match_id) AS row_count, count(DISTINCT match_id) AS matches,
    count(DISTINCT match_id) FILTER (rescued) AS rescued, min(date)::DATE AS first_day, max(date)::DATE AS last_day,
    count(DISTINCT player_id) AS players, missing
FROM absent LEFT JOIN (FROM stored JOIN season_matches USING (match_id)) USING (table_name)
GROUP BY table_name, missing
