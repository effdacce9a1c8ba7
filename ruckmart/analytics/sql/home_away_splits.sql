SELECT team_id, measure, count(*) FILTER (is_home = 'Y') AS home_matches,
    count(*) FILTER (is_home = 'N') AS away_matches,
    avg(value) FILTER (is_home = 'Y') AS home_mean, avg(value) FILTER (is_home = 'N') AS away_mean,
    away_mean / nullif(home_mean, 0) AS away_ratio
FROM side_measures WHERE team_id IS NOT NULL AND value IS NOT NULL GROUP BY team_id, measure
