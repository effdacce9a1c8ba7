WITH teams AS (
    SELECT match_id, team_id, measure, team_value
    FROM current_team_stats UNPIVOT (team_value FOR measure IN (tries, carries, passes, tackles_made, yellow_cards))
),
players AS (
    SELECT match_id, team_id, measure, sum(value)::BIGINT AS player_value, count(*) AS player_rows
    FROM distinct_player_rows UNPIVOT (value FOR measure IN (tries, carries, passes, tackles_made, yellow_cards))
    GROUP BY ALL
)
SELECT *, team_value - player_value AS difference FROM teams JOIN players USING (match_id, team_id, measure)
WHERE difference <> 0
