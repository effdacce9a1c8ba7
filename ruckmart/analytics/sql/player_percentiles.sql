WITH usual AS (
    SELECT player_id, first(position ORDER BY n DESC, position) AS position
    FROM (SELECT player_id, position, count(*) AS n FROM distinct_player_rows WHERE position IS NOT NULL GROUP BY ALL)
    GROUP BY player_id
),
means AS (
    SELECT player_id, measure, count(*) AS observations, sum(value)::DOUBLE / count(*) AS mean_value
    FROM distinct_player_rows UNPIVOT (value FOR measure IN (carries, passes, defenders_beaten, tackles_made,
        turnovers_won))
    WHERE player_id <> '00000000' GROUP BY ALL HAVING observations >= 5
)
SELECT player_id, measure, position_group, observations, mean_value, count(*) OVER alike AS peers,
    100 * cume_dist() OVER (alike ORDER BY mean_value) AS percentile
FROM means JOIN usual USING (player_id)
JOIN (SELECT DISTINCT ON (position) * FROM ref_position ORDER BY position, position_id) USING (position)
WHERE position_group IS NOT NULL
WINDOW alike AS (PARTITION BY position_group, measure)
