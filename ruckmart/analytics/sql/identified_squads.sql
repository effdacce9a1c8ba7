-- The current team rows that name at least one known player, with those players as `squad`.
SELECT match_id, team_id, tries, [id FOR id IN list_distinct(players) IF id <> '00000000'] AS squad
FROM current_team_stats WHERE len(squad) > 0
