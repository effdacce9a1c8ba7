WITH counted(relation, found) AS (
    SELECT 'dim_date', [
        ('unique', 'date_id', count(DISTINCT date_id) FILTER (n > 1)),
        ('not_null', 'date_id', count(*) - count(date_id)),
        ('unique', 'date_day', count(DISTINCT date_day) FILTER (n > 1)),
        ('not_null', 'date_day', count(*) - count(date_day))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY date_day) AS n FROM dim_date)
    UNION ALL SELECT 'dim_position', [
        ('unique', 'position_id', count(DISTINCT position_id) FILTER (n > 1)),
        ('not_null', 'position_id', count(*) - count(position_id))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY position_id) AS n FROM dim_position)
    UNION ALL SELECT 'dim_stadium', [
        ('unique', 'stadium_key', count(DISTINCT stadium_key) FILTER (n > 1)),
        ('not_null', 'stadium_key', count(*) - count(stadium_key))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY stadium_key) AS n FROM dim_stadium)
    UNION ALL SELECT 'dim_team', [
        ('unique', 'team_key', count(DISTINCT team_key) FILTER (n > 1)),
        ('not_null', 'team_key', count(*) - count(team_key)),
        ('unique', 'team_id', count(DISTINCT team_id) FILTER (n > 1)),
        ('not_null', 'team_id', count(*) - count(team_id)),
        ('relationship', 'home_stadium_key',
            count(home_stadium_key) FILTER (home_stadium_key NOT IN (SELECT stadium_key FROM dim_stadium)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY team_id) AS n FROM dim_team)
    UNION ALL SELECT 'dim_player', [
        ('unique', 'player_key', count(DISTINCT player_key) FILTER (n > 1)),
        ('not_null', 'player_key', count(*) - count(player_key)),
        ('not_null', 'team_key', count(*) - count(team_key)),
        ('not_null', 'primary_position_key', count(*) - count(primary_position_key)),
        ('relationship', 'team_key', count(team_key) FILTER (team_key NOT IN (SELECT team_key FROM dim_team)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY player_key) AS n FROM dim_player)
    UNION ALL SELECT 'fact_team_match', [
        ('combination', 'match_id,team_key', count(DISTINCT (match_id, team_key)) FILTER (n > 1)),
        ('not_null', 'team_key', count(*) - count(team_key)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'date_key', count(*) - count(date_key)),
        ('not_null', 'total_points', count(*) - count(total_points)),
        ('relationship', 'team_key', count(team_key) FILTER (team_key NOT IN (SELECT team_key FROM dim_team))),
        ('relationship', 'date_key', count(date_key) FILTER (date_key NOT IN (SELECT date_id FROM dim_date)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id, team_key) AS n FROM fact_team_match)
)
SELECT relation, item[1] AS kind, item[2] AS subject, item[3] AS failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN subject = 'total_points' THEN 'warn' ELSE 'error' END AS status
FROM (SELECT relation, unnest(found) AS item FROM counted)
