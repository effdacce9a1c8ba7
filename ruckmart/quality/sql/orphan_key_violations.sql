SELECT relation, column_name, orphan_value, count(*) AS row_count FROM (
    SELECT 'team_match_stats' AS relation, 'team_id' AS column_name, team_id AS orphan_value
    FROM team_match_stats ANTI JOIN ref_team USING (team_id)
    UNION ALL SELECT 'fact_team_match', 'date_key', date_key::TEXT FROM fact_team_match
        ANTI JOIN dim_date ON date_id = date_key
    UNION ALL SELECT 'team_stats', 'match_id', match_id FROM team_stats ANTI JOIN fact_team_match USING (match_id)
    UNION ALL SELECT 'player_stats', 'match_id', match_id FROM player_stats ANTI JOIN fact_team_match USING (match_id)
    UNION ALL SELECT 'ref_match_home_team_override', 'match_id', match_id
    FROM ref_match_home_team_override ANTI JOIN fact_team_match USING (match_id)
)
WHERE orphan_value IS NOT NULL GROUP BY ALL
