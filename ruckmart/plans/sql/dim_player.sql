WITH voters AS (FROM stg_player_stats WHERE position IS NOT NULL),
names AS (
    SELECT player_id, first(name ORDER BY n DESC, latest DESC NULLS LAST, name NULLS LAST) AS name
    FROM (SELECT player_id, name, count(*) AS n, max(game_date) AS latest FROM voters GROUP BY ALL) GROUP BY player_id
),
teams AS (
    SELECT player_id, first(team_id ORDER BY n DESC, latest DESC NULLS LAST, team_id NULLS LAST) AS source_id
    FROM (SELECT player_id, team_id, count(*) AS n, max(game_date) AS latest FROM voters GROUP BY ALL)
        GROUP BY player_id
),
roles AS (
    SELECT player_id, list(id ORDER BY n DESC, position) AS ids
    FROM (SELECT player_id, position, count(*) AS n FROM voters GROUP BY ALL)
    LEFT JOIN (SELECT position, min(position_id) AS id FROM ref_position GROUP BY position) USING (position)
    GROUP BY player_id
)
SELECT ('0x' || left(md5(player_id), 15))::BIGINT AS player_key, player_id, name,
    (SELECT ('0x' || left(md5(min(team_id)), 15))::BIGINT FROM ref_team WHERE source_team_id = source_id) AS team_key,
    coalesce(ids[1], -1) AS primary_position_key,
    coalesce(ids[2], -1) AS secondary_position_key,
    coalesce(ids[3], -1) AS tertiary_position_key
FROM names JOIN teams USING (player_id) JOIN roles USING (player_id)
