SELECT * FROM (
    SELECT player_id, match_id, team_id, name, position, game_date,
        concat_ws(',',
            CASE WHEN match_day IS NULL THEN 'bad_date' END,
            CASE WHEN name IS NULL THEN 'no_name' END,
            CASE WHEN team_id IS NULL THEN 'no_team' END,
            CASE WHEN match_id NOT IN (SELECT match_id FROM match_registry) THEN 'unknown_match' END,
            CASE WHEN position IS NOT NULL AND NOT EXISTS (FROM ref_position r WHERE r.position = p.position)
                THEN 'unknown_position' END
        ) AS reasons
    FROM dated_player_stats p
)
WHERE reasons <> ''
