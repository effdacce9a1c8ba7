WITH RECURSIVE needs(relation, need) AS (
    SELECT relation, unnest(needed) FROM (VALUES
        ('team_match_stats', ['stg_match_details', 'stg_team_stats', 'ref_team_name_mapping',
            'ref_venue_team_mapping', 'ref_match_home_team_override']),
        ('team_match_scores', ['team_match_stats']),
        ('team_match_points', ['team_match_scores']),
        ('fact_team_match', ['team_match_points']),
        ('dim_player', ['stg_player_stats', 'ref_position', 'ref_team']),
        ('dim_team', ['ref_team', 'ref_stadium']),
        ('dim_stadium', ['ref_stadium']),
        ('dim_position', ['ref_position']),
        ('dim_date', ['ref_rounds'])
    ) listed(relation, needed)
),
own AS (
    SELECT relation, first(status ORDER BY list_position(['error', 'warn', 'pass'], status)) AS worst,
        count(*) FILTER (failures > 0) AS failed
    FROM check_results GROUP BY relation
),
skipped(relation) AS (
    SELECT needs.relation FROM needs JOIN own ON own.relation = need WHERE worst = 'error'
    UNION SELECT needs.relation FROM needs JOIN skipped ON skipped.relation = need
)
SELECT relation, if(is_skipped, 'skipped', worst) AS status, if(is_skipped, NULL, failed) AS failed_checks,
    status IN ('pass', 'warn') AND split_part(relation, '_', 1) IN ('dim', 'fact') AS published
FROM (SELECT *, relation IN (FROM skipped) AS is_skipped FROM own)
