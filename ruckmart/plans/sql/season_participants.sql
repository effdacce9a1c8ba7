SELECT DISTINCT team_id FROM (SELECT unnest([home_team_id, away_team_id]) AS team_id FROM season_matches)
WHERE team_id IS NOT NULL
