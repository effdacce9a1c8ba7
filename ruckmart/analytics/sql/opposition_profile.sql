WITH figures AS (
    SELECT match_id, measure, attack.team_id AS attacker, defence.team_id AS defender, value
    FROM side_measures attack JOIN team_match_stats defence USING (match_id)
    WHERE attacker <> defender AND value IS NOT NULL
        AND measure IN ('tries', 'line_breaks', 'metres_carried', 'offloads', 'ruck_speed_0_3_pct')
),
counted AS (
    SELECT here.match_id, here.defender, measure, here.value AS allowed, avg(elsewhere.value) AS usual
    FROM figures here JOIN figures elsewhere USING (attacker, measure)
    WHERE elsewhere.defender <> here.defender GROUP BY ALL
)
SELECT defender AS team_id, measure, count(*) AS matches, avg(allowed) AS allowed_mean, avg(usual) AS usual_mean
FROM counted GROUP BY ALL
