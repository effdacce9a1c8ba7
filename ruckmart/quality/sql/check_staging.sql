WITH counted(relation, found) AS (
    SELECT 'stg_match_details', [
        ('unique', 'match_id', count(DISTINCT match_id) FILTER (n > 1)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'date', count(*) - count(date)),
        ('not_null', 'home_team', count(*) - count(home_team)),
        ('not_null', 'away_team', count(*) - count(away_team))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id) AS n FROM stg_match_details)
    UNION ALL SELECT 'stg_team_stats', [
        ('combination', 'match_id,team_id', count(DISTINCT [match_id, team_id]) FILTER (n > 1)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'team_id', count(*) - count(team_id))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id, team_id) AS n FROM stg_team_stats)
    UNION ALL SELECT 'stg_player_stats', [
        ('combination', 'match_id,player_id', count(DISTINCT [match_id, player_id]) FILTER (n > 1)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'player_id', count(*) - count(player_id))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id, player_id) AS n FROM stg_player_stats)
)
SELECT relation, item[1] AS kind, item[2] AS subject, item[3] AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN subject = 'match_id,player_id' THEN 'warn' ELSE 'error' END AS status
FROM (SELECT relation, unnest(found) AS item FROM counted)
