SELECT window_start, competition_id, count(*) AS row_count, count(*) - count(delay) AS undated,
    count(*) FILTER (delay > 3) AS late, max(delay) AS max_delay
FROM (
    SELECT landed_at::DATE - unnest(range(7))::INT AS window_start,
        coalesce(competition_id, 'unknown') AS competition_id,
        landed_at::DATE - match_day AS delay
    FROM dated_player_stats
)
GROUP BY window_start, competition_id
