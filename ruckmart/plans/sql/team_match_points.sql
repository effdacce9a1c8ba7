SELECT match_id, team_id,
    (2 + 2 * sign(s.team_score - opponent_score))::BIGINT AS match_points,
    (coalesce(tries, 0) + coalesce(penalty_tries, 0) >= 4)::BIGINT AS try_bonus_point,
    ((opponent_score > s.team_score AND opponent_score - s.team_score <= 7) IS TRUE)::BIGINT AS losing_bonus_point,
    match_points + try_bonus_point + losing_bonus_point AS total_points
FROM team_match_scores s JOIN team_match_stats USING (match_id, team_id)
