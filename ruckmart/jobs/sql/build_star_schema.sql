WITH first_columns AS (
    SELECT 'fact_team_match' AS mart, list(team_key) AS keys FROM fact_team_match
    UNION ALL SELECT 'dim_date', list(date_id) FROM dim_date
    UNION ALL SELECT 'dim_player', list(player_key) FROM dim_player
    UNION ALL SELECT 'dim_team', list(team_key) FROM dim_team
    UNION ALL SELECT 'dim_stadium', list(stadium_key) FROM dim_stadium
    UNION ALL SELECT 'dim_position', list(position_id) FROM dim_position
)
SELECT mart, len(keys) AS row_count, len(list_distinct(keys)) AS distinct_keys,
    len(keys) - list_count(keys) AS null_keys,
    coalesce(list_sum([(k % 1000003 + 1000003) % 1000003 FOR k IN keys]), 0)::BIGINT AS key_checksum
FROM (SELECT mart, coalesce(keys, []) AS keys FROM first_columns)
