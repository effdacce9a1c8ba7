SELECT *,
    rank() OVER (PARTITION BY competition_id, season ORDER BY league_points DESC, won DESC,
        scored - conceded DESC) AS standing
FROM (
    SELECT competition_id, season, team_id, count(*) AS played, count(*) FILTER (result = 'W') AS won,
        count(*) FILTER (result = 'D') AS drawn, count(*) FILTER (result = 'L') AS lost,
        sum(team_score) AS scored, sum(opponent_score) AS conceded,
        sum(bonus_points)::BIGINT AS bonus_points, sum(total_points)::BIGINT AS league_points
    FROM regular_season_results GROUP BY ALL
)
