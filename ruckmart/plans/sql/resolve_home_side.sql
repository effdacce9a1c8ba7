WITH clues AS (
    SELECT match_id,
        (SELECT team_id FROM ref_team_name_mapping WHERE source_team_name = m.home_team) AS home_slug,
        (SELECT team_id FROM ref_team_name_mapping WHERE source_team_name = m.away_team) AS away_slug,
        (SELECT team_id FROM ref_match_home_team_override o WHERE o.match_id = m.match_id) AS confirmed,
        (SELECT team_id FROM ref_venue_team_mapping v WHERE v.venue_id = m.venue_id) AS host
    FROM stg_match_details m
),
decided AS (
    SELECT *, if(confirmed IS NOT NULL, 'override', if(host IN (home_slug, away_slug), 'venue', 'label')) AS decided_by
    FROM clues
)
SELECT match_id, home_slug, away_slug,
    CASE decided_by WHEN 'override' THEN confirmed WHEN 'venue' THEN host ELSE home_slug END AS resolved_home,
    decided_by,
    (home_slug = resolved_home) IS TRUE AS label_agrees
FROM decided
