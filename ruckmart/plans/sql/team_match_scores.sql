WITH sides AS (
    SELECT match_id, team_id, team_score AS r,
        5 * tries + 2 * coalesce(conversions, 0) + 3 * (coalesce(penalty_goals, 0) + coalesce(drop_goals, 0)) AS d
    FROM team_match_stats
)
SELECT match_id, team_id, r AS reported_score, d AS derived_score,
    scores[1 + swapped::INT] AS team_score, scores[2 - swapped::INT] AS opponent_score, swapped AS is_score_swapped
FROM (
    SELECT us.*, [us.r, them.r] AS scores,
        (us.r <> them.r AND abs(us.r - them.d) <= 2 AND abs(them.r - us.d) <= 2
            AND abs(us.r - them.d) + abs(them.r - us.d) < abs(us.r - us.d) + abs(them.r - them.d)) IS TRUE AS swapped
    FROM sides us JOIN sides them USING (match_id)
    WHERE us.team_id <> them.team_id
)
