SELECT ('0x' || left(md5(team_id), 15))::BIGINT AS team_key, team_id, team_name,
    regexp_extract(team_name, '^[^ ]*') AS team_name_short,
    club.* EXCLUDE (team_id, team_name, source_team_id),
    stadium_key AS home_stadium_key
FROM ref_team club LEFT JOIN (FROM dim_stadium WHERE venue_type = 'Primary Home') ON club_name = team_name
