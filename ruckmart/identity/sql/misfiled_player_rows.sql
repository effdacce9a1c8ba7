WITH claims AS (
    SELECT DISTINCT match_id, team_id, name, player_id,
        count(DISTINCT match_id) OVER (PARTITION BY player_id, name) AS support
    FROM player_stats WHERE name IS NOT NULL AND team_id IS NOT NULL AND player_id <> '00000000'
)
SELECT match_id, team_id, name, player_id, first(player_id) OVER rivals AS owner_id,
    support, first(support) OVER rivals AS owner_support
FROM claims WINDOW rivals AS (PARTITION BY match_id, team_id, name ORDER BY support DESC, player_id)
QUALIFY player_id <> owner_id
