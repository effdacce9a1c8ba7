SELECT coalesce(COLUMNS(['season', 'competition_id', 'team_id', 'side']), '*'), sides, matches, wins,
    league_points, mean_score
FROM (
    SELECT season::TEXT AS season, competition_id, team_id, if(is_home, 'home', 'away') AS side,
        count(*) AS sides, count(DISTINCT match_id) AS matches, count(*) FILTER (result = 'W') AS wins,
        sum(total_points)::BIGINT AS league_points, avg(team_score) AS mean_score
    FROM club_results GROUP BY CUBE (1, 2, 3, 4) HAVING count(*) > 0
)
