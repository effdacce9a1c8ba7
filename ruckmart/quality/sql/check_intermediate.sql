WITH counted(relation, found) AS (
    SELECT 'team_match_stats', [
        ('combination', 'match_id,team_id', count(DISTINCT [match_id, team_id]) FILTER (n > 1)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'team_id', count(*) - count(team_id)),
        ('not_null', 'date_key', count(*) - count(date_key)),
        ('relationship', 'team_id', count(team_id) FILTER (team_id NOT IN (SELECT team_id FROM ref_team))),
        ('accepted', 'is_home', count(DISTINCT is_home) FILTER (is_home NOT IN ('Y', 'N'))),
        ('accepted', 'is_away', count(DISTINCT is_away) FILTER (is_away NOT IN ('Y', 'N')))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id, team_id) AS n FROM team_match_stats)
    UNION ALL SELECT 'team_match_scores', [
        ('combination', 'match_id,team_id', count(DISTINCT [match_id, team_id]) FILTER (n > 1)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'team_id', count(*) - count(team_id)),
        ('not_null', 'is_score_swapped', count(*) - count(is_score_swapped))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id, team_id) AS n FROM team_match_scores)
    UNION ALL SELECT 'team_match_points', [
        ('combination', 'match_id,team_id', count(DISTINCT [match_id, team_id]) FILTER (n > 1)),
        ('not_null', 'match_id', count(*) - count(match_id)),
        ('not_null', 'team_id', count(*) - count(team_id)),
        ('accepted', 'match_points', count(DISTINCT match_points) FILTER (match_points NOT IN (0, 2, 4))),
        ('not_null', 'try_bonus_point', count(*) - count(try_bonus_point)),
        ('accepted', 'try_bonus_point', count(DISTINCT try_bonus_point) FILTER (try_bonus_point NOT IN (0, 1))),
        ('not_null', 'losing_bonus_point', count(*) - count(losing_bonus_point)),
        ('accepted', 'losing_bonus_point', count(DISTINCT losing_bonus_point) FILTER (losing_bonus_point NOT IN (0, 1)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY match_id, team_id) AS n FROM team_match_points)
)
SELECT relation, item[1] AS kind, item[2] AS subject, item[3] AS failures, if(failures = 0, 'pass', 'error') AS status
FROM (SELECT relation, unnest(found) AS item FROM counted)
