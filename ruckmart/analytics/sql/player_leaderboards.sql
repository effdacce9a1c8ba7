SELECT competition_id, season, measure, player_id, sum(value)::BIGINT AS total,
    rank() OVER (PARTITION BY competition_id, season, measure ORDER BY total DESC) AS place,
    count(DISTINCT match_id) AS matches
FROM distinct_player_rows UNPIVOT INCLUDE NULLS (value FOR measure IN (points, tries, tackles_made, defenders_beaten))
WHERE competition_id IS NOT NULL AND season IS NOT NULL AND player_id <> '00000000'
GROUP BY competition_id, season, measure, player_id HAVING total > 0
QUALIFY place <= 10
