WITH visits AS (
    SELECT venue_id, matches, club, count(*) AS n
    FROM (
        SELECT venue_id, count(*) OVER (PARTITION BY venue_id) AS matches,
            unnest(list_distinct([home_slug, away_slug])) AS club
        FROM stg_match_details JOIN resolve_home_side USING (match_id) JOIN dedupe_fixtures USING (match_id)
        WHERE is_kept AND venue_id || home_slug || away_slug IS NOT NULL
    )
    GROUP BY ALL
)
SELECT venue_id, matches, first(club ORDER BY n DESC, club) AS top_club, max(n) AS top_matches,
    CASE WHEN matches >= 2 AND count(*) FILTER (n = matches) = 1 THEN top_club END AS inferred_club,
    team_id AS mapped_club
FROM visits LEFT JOIN ref_venue_team_mapping USING (venue_id) GROUP BY venue_id, matches, team_id
