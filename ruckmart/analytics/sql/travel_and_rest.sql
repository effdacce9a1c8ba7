WITH grounds AS (
    SELECT DISTINCT ON (team_id) team_id AS club,
        radians(nullif(latitude::TEXT, 'nan')::DOUBLE) AS lat, radians(nullif(longitude::TEXT, 'nan')::DOUBLE) AS lon
    FROM ref_team JOIN ref_stadium ON club_name = team_name AND venue_type = 'Primary Home'
    ORDER BY team_id, stadium_id
)
SELECT match_id, team_id, result,
    match_day - lag(match_day) OVER (PARTITION BY team_id ORDER BY match_day, match_id) AS rest_days,
    CASE
        WHEN is_home THEN 0
        WHEN bool_or(is_home) OVER (PARTITION BY match_id) THEN 2 * 6371
            * asin(sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))
    END AS travel_km
FROM club_results LEFT JOIN grounds a ON a.club = team_id LEFT JOIN grounds b ON b.club = opponent_id
