WITH leads AS (
    SELECT us.measure, us.value - them.value AS lead, team_score - opponent_score AS margin
    FROM club_results r
    JOIN side_measures us ON us.match_id = r.match_id AND us.team_id = r.team_id
    JOIN side_measures them ON them.match_id = r.match_id AND them.team_id = r.opponent_id AND them.measure = us.measure
    WHERE r.is_home AND lead IS NOT NULL
)
SELECT column_name AS measure, count(lead) AS matches, count(*) FILTER (lead <> 0 AND margin <> 0) AS decided,
    count(*) FILTER (lead * margin > 0) AS leader_won,
    CASE WHEN count(DISTINCT lead) > 1 AND count(DISTINCT margin) > 1 THEN corr(lead, margin) END AS correlation
FROM (DESCRIBE team_stats) LEFT JOIN leads ON leads.measure = column_name
WHERE column_name NOT IN ('match_id', 'team_id', 'players', 'landed_at')
GROUP BY column_name
