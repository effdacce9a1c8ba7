SELECT team_id, match_id, previous_match_id, len(squad) AS squad_size,
    CASE WHEN earlier IS NOT NULL THEN len(list_intersect(squad, earlier)) END AS retained,
    len(squad) - retained AS came_in, len(earlier) - retained AS went_out
FROM (
    SELECT *, lag(match_id) OVER played AS previous_match_id, lag(squad) OVER played AS earlier
    FROM identified_squads JOIN stg_match_details USING (match_id)
    WINDOW played AS (PARTITION BY team_id ORDER BY date, match_id)
)
