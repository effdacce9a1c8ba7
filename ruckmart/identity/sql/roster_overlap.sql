WITH rosters AS (
    SELECT *, count(*) OVER (PARTITION BY team_id) AS n
    FROM (SELECT DISTINCT team_id, unnest(squad) AS id FROM identified_squads)
)
SELECT a.team_id AS team_a, b.team_id AS team_b, count(*) AS shared, shared / (a.n + b.n - shared) AS similarity
FROM rosters a JOIN rosters b USING (id)
WHERE a.team_id < b.team_id GROUP BY a.team_id, b.team_id, a.n, b.n HAVING similarity >= 0.4
