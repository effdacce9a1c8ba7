WITH RECURSIVE aliases AS (
    SELECT DISTINCT id, nullif(lower(trim(name, ' ')), '') AS name
    FROM (SELECT unnest([home_team_id, away_team_id]) AS id, unnest([home_team, away_team]) AS name FROM match_details)
    WHERE id IS NOT NULL
),
reach(id, other) AS (
    SELECT id, id FROM aliases
    UNION SELECT reach.id, b.id FROM reach JOIN aliases a ON a.id = other JOIN aliases b ON b.name = a.name
)
SELECT reach.id AS source_team_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_ids,
    count(DISTINCT name) AS cluster_names
FROM reach JOIN aliases ON aliases.id = other GROUP BY reach.id
