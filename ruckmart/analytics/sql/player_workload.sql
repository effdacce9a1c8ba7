SELECT *, (sum(contacts) OVER four_weeks)::BIGINT AS contacts_28d, count(*) OVER four_weeks AS days_played_28d,
    match_day - lag(match_day) OVER (PARTITION BY player_id ORDER BY match_day) AS rest_days
FROM (
    SELECT player_id, match_day, sum(coalesce(carries, 0) + coalesce(tackles_made, 0))::BIGINT AS contacts
    FROM distinct_player_rows WHERE match_day IS NOT NULL GROUP BY ALL
)
WINDOW four_weeks AS (PARTITION BY player_id ORDER BY match_day RANGE INTERVAL 27 DAYS PRECEDING)
