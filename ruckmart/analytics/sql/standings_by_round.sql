SELECT *, rank() OVER (PARTITION BY competition_id, season, round_id ORDER BY league_points DESC) AS standing
FROM (
    SELECT competition_id, c.season, team_id, round_id, count(*) FILTER (match_day <= end_date) AS played,
        sum(if(match_day <= end_date, total_points, 0))::BIGINT AS league_points
    FROM regular_season_results c JOIN ref_rounds ON c.season = year(start_date) - (month(start_date) < 8)::INT
    WHERE competition = 'League' AND round_type = 'normal' AND start_date <= end_date
    GROUP BY ALL
)
