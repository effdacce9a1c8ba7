WITH first_results AS (
    SELECT DISTINCT ON (match_id) * FROM match_details
    WHERE home_score::TEXT <> 'nan' AND away_score::TEXT <> 'nan' ORDER BY match_id, landed_at, file_row
)
SELECT *
FROM (SELECT match_id, unnest(list_distinct([home_team_id, away_team_id])) AS team_id, landed_at AS result_at
    FROM first_results)
LEFT JOIN (SELECT match_id, team_id, min(landed_at) AS stats_at FROM team_stats GROUP BY ALL) USING (match_id, team_id)
WHERE (stats_at <= result_at + INTERVAL 48 HOURS) IS NOT TRUE
