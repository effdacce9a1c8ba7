SELECT * FROM (
    SELECT 'stg_player_stats' AS relation, match_id AS key_1, player_id AS key_2,
        count(*) AS row_count, count(DISTINCT r) AS variants
    FROM stg_player_stats r GROUP BY ALL
    UNION ALL SELECT 'stg_team_stats', match_id, team_id, count(*), count(DISTINCT r) FROM stg_team_stats r GROUP BY ALL
    UNION ALL SELECT 'dim_date', date_id::TEXT, '', count(*), count(DISTINCT r) FROM dim_date r GROUP BY ALL
    UNION ALL SELECT 'dim_team', team_id, '', count(*), count(DISTINCT r) FROM dim_team r GROUP BY ALL
)
WHERE row_count > 1
