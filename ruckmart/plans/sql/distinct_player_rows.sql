-- The distinct staged player rows, with the day and season of those that have a real date.
SELECT *, year(match_day) - (month(match_day) < 8)::INT AS season
FROM (
    SELECT DISTINCT *,
        CASE WHEN game_date BETWEEN 10000000 AND 99999999 THEN try_strptime(game_date::TEXT,
            '%Y%m%d')::DATE END AS match_day
    FROM stg_player_stats
)
