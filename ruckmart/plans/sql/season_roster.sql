SELECT player_id, count(*) AS squads, player_id IN (SELECT player_id FROM player_stats) AS has_history
FROM (
    SELECT unnest(list_distinct(players)) AS player_id FROM current_team_stats
        WHERE team_id IN (FROM season_participants)
)
GROUP BY player_id
