-- The first row of each match's latest delivery.
SELECT DISTINCT ON (match_id)
    match_id, kickoff_time, competition_id, competition, venue_id,
    home_team_id, home_team, nullif(home_score::TEXT, 'nan')::DOUBLE AS home_score,
    away_team_id, away_team, nullif(away_score::TEXT, 'nan')::DOUBLE AS away_score, landed_at
FROM match_details
ORDER BY match_id, landed_at DESC, file_row
