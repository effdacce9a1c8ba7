-- The raw player rows, with the day of those that have a real date.
SELECT *,
    CASE WHEN game_date BETWEEN 10000000 AND 99999999 THEN try_strptime(game_date::TEXT, '%Y%m%d')::DATE END
        AS match_day
FROM player_stats
