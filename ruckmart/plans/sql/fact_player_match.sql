SELECT ('0x' || left(md5(match_id || '~' || player_id || '~' || team_id), 15))::BIGINT AS appearance_key,
    match_id, player_id, team_id AS source_team_id,
    ('0x' || left(md5(player_id), 15))::BIGINT AS player_key,
    ('0x' || left(md5(CASE team_id WHEN home_team_id THEN home_slug WHEN away_team_id THEN away_slug END), 15))::BIGINT
        AS team_key,
    strftime(date, '%Y%m%d')::BIGINT AS date_key,
    coalesce(min(id), -1) AS position_key, count(*) AS source_rows,
    sum(tries)::BIGINT AS tries, sum(points)::BIGINT AS points, sum(carries)::BIGINT AS carries,
    sum(metres_carried) AS metres_carried, sum(passes)::BIGINT AS passes,
    sum(tackles_made)::BIGINT AS tackles_made, sum(tackles_missed)::BIGINT AS tackles_missed,
    sum(yellow_cards)::BIGINT AS yellow_cards, sum(red_cards)::BIGINT AS red_cards
FROM distinct_player_rows
JOIN stg_match_details USING (match_id) JOIN resolve_home_side USING (match_id) JOIN dedupe_fixtures USING (match_id)
LEFT JOIN (SELECT position, min(position_id) AS id FROM ref_position GROUP BY position) USING (position)
WHERE is_kept AND team_id IS NOT NULL
GROUP BY ALL
