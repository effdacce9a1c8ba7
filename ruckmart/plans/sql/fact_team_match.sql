SELECT ('0x' || left(md5(team_id), 15))::BIGINT AS team_key, sides.* EXCLUDE (team_id, team_score),
    outcomes.team_score, opponent_score, is_score_swapped, match_points, losing_bonus_point, try_bonus_point,
        total_points
FROM team_match_stats sides
LEFT JOIN (FROM team_match_scores JOIN team_match_points USING (match_id, team_id)) outcomes USING (match_id, team_id)
