SELECT us.match_id, us.team_id, them.team_id AS opponent_id, m.date::DATE AS match_day,
    year(m.date) - (month(m.date) < 8)::INT AS season,
    coalesce(b.competition_id, 'unknown') AS competition_id,
    s.is_home = 'Y' AS is_home, us.team_score, us.opponent_score,
    CASE match_points WHEN 4 THEN 'W' WHEN 2 THEN 'D' ELSE 'L' END AS result,
    try_bonus_point + losing_bonus_point AS bonus_points, total_points
FROM team_match_scores us
JOIN team_match_points USING (match_id, team_id)
JOIN team_match_stats s USING (match_id, team_id)
JOIN stg_match_details m USING (match_id)
LEFT JOIN backfill_seasons b USING (match_id)
JOIN team_match_scores them ON them.match_id = us.match_id AND them.team_id <> us.team_id
WHERE match_points IS NOT NULL
