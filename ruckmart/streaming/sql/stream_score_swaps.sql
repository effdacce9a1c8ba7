WITH implied AS (
    SELECT match_id, team_id,
        5 * tries + 2 * coalesce(conversions, 0) + 3 * (coalesce(penalty_goals, 0) + coalesce(drop_goals, 0)) AS d
    FROM current_team_stats
)
SELECT m.match_id, home_score, away_score, h.d AS home_derived, a.d AS away_derived,
    home_score <> away_score AND abs(home_score - a.d) <= 2 AND abs(away_score - h.d) <= 2
        AND abs(home_score - a.d) + abs(away_score - h.d) < abs(home_score - h.d) + abs(away_score - a.d)
            AS is_score_swapped
FROM current_details m
JOIN implied h ON h.match_id = m.match_id AND h.team_id = home_team_id
JOIN implied a ON a.match_id = m.match_id AND a.team_id = away_team_id
WHERE home_score + away_score + h.d + a.d IS NOT NULL
