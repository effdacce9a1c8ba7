SELECT season, team_id, count(*) AS played, count(*) FILTER (result = 'W') AS won,
    sum(bonus_points)::BIGINT AS bonus_points, sum(total_points)::BIGINT AS league_points
FROM club_results GROUP BY season, team_id
