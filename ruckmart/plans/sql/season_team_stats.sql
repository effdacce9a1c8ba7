SELECT * EXCLUDE (landed_at) REPLACE (to_json(players)::TEXT AS players)
FROM stg_team_stats
WHERE team_id IN (FROM season_participants) AND match_id IN (SELECT match_id FROM season_matches)
