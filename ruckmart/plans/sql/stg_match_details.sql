SELECT * FROM dated_matches
QUALIFY competition_id IS NOT NULL
    OR count(competition_id) OVER (PARTITION BY date, list_sort([home_team_id, away_team_id])) = 0
