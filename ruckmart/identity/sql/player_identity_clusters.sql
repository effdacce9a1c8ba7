WITH RECURSIVE held AS (
    SELECT player_id AS id, team_id, lower(trim(nfc_normalize(name), ' ')) AS compared
    FROM player_stats WHERE player_id <> '00000000' AND team_id IS NOT NULL AND compared <> ''
    GROUP BY ALL HAVING count(DISTINCT match_id) >= 2
),
reach(player_id, other) AS (
    SELECT player_id, player_id FROM player_stats WHERE player_id <> '00000000'
    UNION SELECT player_id, b.id FROM reach JOIN held a ON a.id = other JOIN held b USING (team_id, compared)
)
SELECT player_id, min(other) AS person_id, count(*) AS cluster_ids FROM reach GROUP BY player_id
