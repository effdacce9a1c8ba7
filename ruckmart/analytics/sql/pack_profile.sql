SELECT packs.*, scrums_won / nullif(total_scrums, 0) AS scrum_success, lineouts_won
    / nullif(total_lineouts, 0) AS lineout_success
FROM (
    SELECT match_id, team_id, count(*) AS forwards, count(weight_kg) AS weighed, avg(weight_kg) AS mean_weight_kg
    FROM distinct_player_rows
    WHERE team_id IS NOT NULL
        AND position IN (SELECT position FROM ref_position
            WHERE position_group IN ('Front Row', 'Second Row', 'Back Row'))
    GROUP BY ALL
) packs LEFT JOIN current_team_stats USING (match_id, team_id)
