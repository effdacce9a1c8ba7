-- One row for each of the 36 measures of each side, null or not.
SELECT match_id, team_id, is_home, measure, value
FROM team_match_stats UNPIVOT INCLUDE NULLS (
    value FOR measure IN (COLUMNS(* EXCLUDE (team_id, match_id, date_key, kickoff_time, team_score, is_home, is_away)))
)
