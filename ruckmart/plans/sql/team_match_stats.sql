SELECT slug AS team_id, s.match_id, strftime(date, '%Y%m%d')::BIGINT AS date_key, kickoff_time, score AS team_score,
    if(slug = resolved_home, 'Y', 'N') AS is_home,
    if(slug = resolved_home, 'N', 'Y') AS is_away,
    t.* EXCLUDE (match_id, team_id, players, landed_at)
FROM listed_sides s LEFT JOIN current_team_stats t ON t.match_id = s.match_id AND t.team_id = s.source_team_id
