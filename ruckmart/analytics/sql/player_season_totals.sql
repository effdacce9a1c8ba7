SELECT player_id, season, count(DISTINCT match_id) AS matches, sum(p.tries)::BIGINT AS tries,
    sum(p.points)::BIGINT AS points, sum(p.carries)::BIGINT AS carries, sum(p.metres_carried) AS metres_carried,
    sum(p.tackles_made)::BIGINT AS tackles_made, sum(p.yellow_cards)::BIGINT AS yellow_cards,
    sum(p.red_cards)::BIGINT AS red_cards,
    sum(p.tackles_made) FILTER (tackles_missed IS NOT NULL) / nullif(sum(p.tackles_made + tackles_missed), 0)
        AS tackle_success,
    sum(p.metres_carried) FILTER (p.carries IS NOT NULL)
        / nullif(sum(p.carries) FILTER (p.metres_carried IS NOT NULL), 0)
        AS metres_per_carry
FROM distinct_player_rows p WHERE season IS NOT NULL GROUP BY player_id, season
