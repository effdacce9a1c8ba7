SELECT player_id, count(*) AS playing_days, count(*) FILTER (teams > 1) AS clash_days,
    min(match_day) FILTER (teams > 1) AS first_clash, max(teams) AS most_teams,
    len(list_distinct(flatten(list(spellings) FILTER (teams > 1)))) AS clash_names
FROM (
    SELECT player_id, match_day, count(DISTINCT team_id) AS teams, list(name) AS spellings
    FROM dated_player_stats WHERE team_id IS NOT NULL AND match_day IS NOT NULL GROUP BY ALL
)
GROUP BY player_id HAVING clash_days > 0
