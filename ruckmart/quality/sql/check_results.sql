SELECT 'reference' AS layer, * FROM check_reference_tables
UNION ALL SELECT 'staging', * FROM check_staging
UNION ALL SELECT 'intermediate', * FROM check_intermediate
UNION ALL SELECT 'marts', * FROM check_marts
UNION ALL SELECT 'rules', relation, rule, 'match_id', count(match_id), if(count(match_id) = 0, 'pass', 'error')
FROM (VALUES
    ('fact_team_match', 'two_teams'), ('team_match_stats', 'one_home'), ('team_match_points', 'pair_sum'),
    ('team_match_points', 'follows_scores'), ('team_match_points', 'bonus_valid')
) rules(relation, rule)
LEFT JOIN match_rule_violations USING (rule) GROUP BY relation, rule
