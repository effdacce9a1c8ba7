SELECT * REPLACE (
    nullif(conversion_22m::TEXT, 'nan')::DOUBLE AS conversion_22m,
    nullif(post_contact_metres::TEXT, 'nan')::DOUBLE AS post_contact_metres,
    nullif(ruck_speed_0_3_pct::TEXT, 'nan')::DOUBLE AS ruck_speed_0_3_pct,
    nullif(ruck_speed_3_6_pct::TEXT, 'nan')::DOUBLE AS ruck_speed_3_6_pct,
    nullif(ruck_speed_6_plus_pct::TEXT, 'nan')::DOUBLE AS ruck_speed_6_plus_pct,
    nullif(possession::TEXT, 'nan')::DOUBLE AS possession,
    nullif(metres_carried::TEXT, 'nan')::DOUBLE AS metres_carried
)
FROM team_stats
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY match_id, team_id)
