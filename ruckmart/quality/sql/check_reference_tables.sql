WITH cells AS (
    FROM (SELECT 'ref_team' AS relation, COLUMNS(*)::TEXT FROM ref_team)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
    UNION ALL FROM (SELECT 'ref_stadium' AS relation, COLUMNS(*)::TEXT FROM ref_stadium)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
    UNION ALL FROM (SELECT 'ref_team_name_mapping' AS relation, COLUMNS(*)::TEXT FROM ref_team_name_mapping)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
    UNION ALL FROM (SELECT 'ref_venue_team_mapping' AS relation, COLUMNS(*)::TEXT FROM ref_venue_team_mapping)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
    UNION ALL FROM (SELECT 'ref_match_home_team_override' AS relation, COLUMNS(*)::TEXT
        FROM ref_match_home_team_override)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
    UNION ALL FROM (SELECT 'ref_rounds' AS relation, COLUMNS(*)::TEXT FROM ref_rounds)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
    UNION ALL FROM (SELECT 'ref_position' AS relation, COLUMNS(*)::TEXT FROM ref_position)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(* EXCLUDE relation)))
),
declared AS (
    SELECT relation, kind, unnest(subjects) AS subject, allowed FROM (VALUES
        ('ref_team', 'unique', ['team_id'], NULL),
        ('ref_team', 'not_null', ['team_id', 'team_name'], NULL),
        ('ref_stadium', 'unique', ['stadium_id'], NULL),
        ('ref_stadium', 'not_null', ['stadium_id', 'club_name', 'stadium_name', 'venue_type'], NULL),
        ('ref_stadium', 'accepted', ['venue_type'], ['Primary Home', 'Marquee Venue']),
        ('ref_team_name_mapping', 'unique', ['source_team_name'], NULL),
        ('ref_team_name_mapping', 'not_null', ['source_team_name', 'team_id'], NULL),
        ('ref_venue_team_mapping', 'unique', ['venue_id'], NULL),
        ('ref_venue_team_mapping', 'not_null', ['venue_id', 'team_id'], NULL),
        ('ref_match_home_team_override', 'unique', ['match_id'], NULL),
        ('ref_match_home_team_override', 'not_null', ['match_id', 'team_id'], NULL),
        ('ref_rounds', 'unique', ['round_id'], NULL),
        ('ref_rounds', 'not_null', ['round_id', 'season', 'competition', 'round_type', 'start_date', 'end_date'], NULL),
        ('ref_rounds', 'accepted', ['competition'], ['League', 'Shield', 'Crown Cup']),
        ('ref_position', 'unique', ['position_id'], NULL),
        ('ref_position', 'not_null',
            ['position_id', 'position', 'position_description', 'position_group', 'position_unit'], NULL),
        ('ref_position', 'accepted', ['position_unit'], ['Forwards', 'Backs', 'Unknown']),
        ('ref_position', 'accepted', ['position_group'],
            ['Front Row', 'Second Row', 'Back Row', 'Half-Backs', 'Centres',
            'Back Three', 'Forwards Substitute', 'Backs Substitute', 'Unknown'])
    ) listed(relation, kind, subjects, allowed)
)
SELECT relation, kind, subject,
    CASE kind
        WHEN 'unique' THEN count(value) FILTER (n > 1)
        WHEN 'not_null' THEN coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
        ELSE count(value) FILTER (NOT list_contains(allowed, value))
    END AS failures,
    if(failures = 0, 'pass', 'error') AS status
FROM declared LEFT JOIN (SELECT relation, subject, value, count(*) AS n FROM cells GROUP BY ALL)
    USING (relation, subject)
GROUP BY relation, kind, subject
