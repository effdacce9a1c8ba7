SELECT team_id AS club_a, opponent_id AS club_b, count(*) AS meetings, count(*) FILTER (result = 'W') AS a_wins,
    count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'L') AS b_wins,
    sum(team_score) AS a_scored, sum(opponent_score) AS b_scored, max(match_day) AS last_day,
    CASE last(result ORDER BY match_day, match_id) WHEN 'W' THEN team_id WHEN 'L' THEN opponent_id END AS last_winner
FROM club_results WHERE team_id < opponent_id GROUP BY team_id, opponent_id
