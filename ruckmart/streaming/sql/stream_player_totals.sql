SELECT player_id, count(*) AS appearances,
    coalesce(sum(tries), 0)::BIGINT AS tries, coalesce(sum(points), 0)::BIGINT AS points,
    coalesce(sum(carries), 0)::BIGINT AS carries, coalesce(sum(tackles_made), 0)::BIGINT AS tackles_made,
    max(game_date) AS last_game_date
FROM distinct_player_rows GROUP BY player_id
