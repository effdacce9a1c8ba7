SELECT * FROM fact_team_match
