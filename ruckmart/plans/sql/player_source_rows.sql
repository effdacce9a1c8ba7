-- The source's own columns of the player rows, with NaN as null.
SELECT * EXCLUDE (landed_at) REPLACE (
    nullif(weight_kg::TEXT, 'nan')::DOUBLE AS weight_kg,
    nullif(height_cm::TEXT, 'nan')::DOUBLE AS height_cm,
    nullif(carries_per_minute::TEXT, 'nan')::DOUBLE AS carries_per_minute,
    nullif(metres_carried::TEXT, 'nan')::DOUBLE AS metres_carried,
    nullif(meters_run::TEXT, 'nan')::DOUBLE AS meters_run,
    nullif(kick_percent_success::TEXT, 'nan')::DOUBLE AS kick_percent_success,
    nullif(total_tackles_per_minute::TEXT, 'nan')::DOUBLE AS total_tackles_per_minute
)
FROM player_stats
