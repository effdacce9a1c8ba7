SELECT match_id, team_id, count(*) OVER recent AS recent_matches,
    coalesce(string_agg(result, '') OVER recent, '') AS form,
    coalesce(sum(total_points) OVER recent, 0)::BIGINT AS recent_points,
    avg(team_score) OVER recent AS mean_scored, avg(opponent_score) OVER recent AS mean_conceded
FROM club_results
WINDOW recent AS (PARTITION BY team_id ORDER BY match_day, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
