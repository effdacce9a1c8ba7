SELECT DISTINCT * FROM stg_team_stats
