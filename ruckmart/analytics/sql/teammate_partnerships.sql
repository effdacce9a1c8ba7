WITH picks AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS picked
    FROM (SELECT match_id, team_id, tries, unnest(squad) AS id FROM identified_squads)
)
SELECT a.id AS player_a, b.id AS player_b, count(*) AS together,
    together / (a.picked + b.picked - together) AS overlap, avg(a.tries) AS mean_tries
FROM picks a JOIN picks b USING (match_id, team_id)
WHERE a.id < b.id GROUP BY a.id, b.id, a.picked, b.picked HAVING together >= 5
