WITH from_players AS (
    SELECT s.match_id, slug AS team_id, sum(tries) AS player_tries
    FROM listed_sides s JOIN distinct_player_rows p ON p.match_id = s.match_id AND p.team_id = s.source_team_id
    GROUP BY s.match_id, slug
)
SELECT season, team_id, count(*) AS matches, sum(r.total_points)::BIGINT AS points_as_built,
    sum(match_points + losing_bonus_point + (coalesce(tries, 0) >= 4)::INT)::BIGINT AS points_without_penalty_tries,
    sum(match_points + losing_bonus_point + (coalesce(tries, player_tries, 0) + coalesce(penalty_tries,
        0) >= 4)::INT)::BIGINT
        AS points_with_player_tries,
    count(player_tries) FILTER (tries IS NULL) AS filled_matches
FROM club_results r
JOIN team_match_points USING (match_id, team_id)
JOIN team_match_stats USING (match_id, team_id)
LEFT JOIN from_players USING (match_id, team_id)
GROUP BY season, team_id
