WITH per_match AS (
    SELECT match_id, sum(match_points)::BIGINT AS pair_sum,
        count(*) FILTER (match_points <> 2 + 2 * sign(team_score - opponent_score)) AS follows_scores,
        count(*) FILTER (
            losing_bonus_point * match_points > 0 OR total_points > 5
            OR total_points - match_points <> try_bonus_point + losing_bonus_point
        ) AS bonus_valid
    FROM team_match_points JOIN team_match_scores USING (match_id, team_id) GROUP BY match_id
    UNION ALL BY NAME
    SELECT match_id, count(*) AS two_teams, count(*) FILTER (is_home = 'Y') AS one_home FROM fact_team_match
        GROUP BY match_id
)
SELECT rule, match_id, observed
FROM per_match UNPIVOT (observed FOR rule IN (two_teams, one_home, pair_sum, follows_scores, bonus_valid))
WHERE observed <> CASE rule WHEN 'two_teams' THEN 2 WHEN 'one_home' THEN 1 WHEN 'pair_sum' THEN 4 ELSE 0 END
