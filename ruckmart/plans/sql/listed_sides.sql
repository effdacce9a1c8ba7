-- Both sides of each kept match, as the source lists them.
SELECT match_id, date, kickoff_time, resolved_home,
    unnest(['home', 'away']) AS side,
    unnest([home_team_id, away_team_id]) AS source_team_id,
    unnest([home_slug, away_slug]) AS slug,
    unnest([home_score, away_score]) AS score
FROM stg_match_details JOIN resolve_home_side USING (match_id) JOIN dedupe_fixtures USING (match_id)
WHERE is_kept
