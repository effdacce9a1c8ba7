WITH squads AS (SELECT match_id, team_id, list_distinct(players) AS squad FROM current_team_stats
    WHERE players IS NOT NULL),
recorded AS (SELECT match_id, team_id, list(DISTINCT player_id) AS seen FROM player_stats GROUP BY ALL),
strangers AS (
    SELECT match_id, team_id, count(*) AS n
    FROM (SELECT match_id, team_id, unnest(squad) AS player_id FROM squads) ANTI JOIN player_stats USING (player_id)
    GROUP BY ALL
)
SELECT match_id, team_id, len(squad) AS squad_size, len(list_intersect(squad, coalesce(seen, []))) AS with_stats,
    coalesce(len(seen), 0) - with_stats AS not_in_squad, coalesce(n, 0) AS without_history
FROM squads LEFT JOIN recorded USING (match_id, team_id) LEFT JOIN strangers USING (match_id, team_id)
