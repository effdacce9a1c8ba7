SELECT match_id, side, source_team_id,
    CASE
        WHEN source_team_id IS NULL THEN 'no_source_id'
        WHEN EXISTS (
            FROM team_stats t JOIN dedupe_fixtures d USING (match_id)
            WHERE d.kept_match_id = s.match_id AND t.team_id = s.source_team_id
        ) THEN 'under_twin'
        WHEN source_team_id NOT IN (SELECT team_id FROM team_stats) THEN 'no_team_history'
        ELSE 'not_recorded'
    END AS reason,
    (SELECT count(*) FROM player_stats p WHERE p.match_id = s.match_id AND p.team_id = s.source_team_id) AS player_rows
FROM listed_sides s
WHERE NOT EXISTS (FROM team_stats t WHERE t.match_id = s.match_id AND t.team_id = s.source_team_id)
