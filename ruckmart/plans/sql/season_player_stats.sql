SELECT * FROM player_source_rows
WHERE player_id IN (SELECT player_id FROM season_roster) AND match_id IN (SELECT match_id FROM season_matches)
