-- The repairs of the team fact and the club vote of the player dimension, over one season's rows alone.
WITH named AS (
    SELECT m.*, h.team_id AS home_slug, a.team_id AS away_slug,
        coalesce(o.team_id, if(v.team_id = a.team_id, a.team_id, h.team_id)) AS host
    FROM season_matches m
    LEFT JOIN ref_match_home_team_override o USING (match_id)
    LEFT JOIN ref_venue_team_mapping v USING (venue_id)
    LEFT JOIN ref_team_name_mapping h ON h.source_team_name = home_team
    LEFT JOIN ref_team_name_mapping a ON a.source_team_name = away_team
),
kept AS (
    SELECT first(match_id ORDER BY (home_slug = host) IS NOT TRUE, match_id) AS match_id FROM named
    GROUP BY date,
        if(home_slug || away_slug IS NULL, [], list_sort([home_slug, away_slug])),
        if(home_score + away_score IS NULL, [], list_sort([round(home_score), round(away_score)]))
),
sides AS (
    SELECT match_id, slug, r, slug = host AS at_home, coalesce(tries, 0) + coalesce(penalty_tries, 0) AS all_tries,
        5 * tries + 2 * coalesce(conversions, 0) + 3 * (coalesce(penalty_goals, 0) + coalesce(drop_goals, 0)) AS d
    FROM (
        SELECT match_id, host, unnest([home_team_id, away_team_id]) AS team_id,
            unnest([home_slug, away_slug]) AS slug, unnest([home_score, away_score]) AS r
        FROM named JOIN kept USING (match_id)
    )
    LEFT JOIN (SELECT DISTINCT * FROM season_team_stats) USING (match_id, team_id)
),
outcomes AS (
    SELECT us.slug, us.at_home,
        (abs(us.r - them.d) <= 2 AND abs(them.r - us.d) <= 2
            AND abs(us.r - them.d) + abs(them.r - us.d) < abs(us.r - us.d) + abs(them.r - them.d)) IS TRUE
                AS is_swapped,
        (us.r - them.r) * if(is_swapped, -1, 1) AS margin,
        2 + 2 * sign(margin) + (margin < 0 AND margin >= -7)::INT + (us.all_tries >= 4)::INT AS points
    FROM sides us LEFT JOIN sides them ON them.match_id = us.match_id AND them.slug <> us.slug
),
squads AS (
    SELECT (SELECT min(team_id) FROM ref_team WHERE source_team_id = chosen) AS slug, count(*) AS players
    FROM (
        SELECT first(team_id ORDER BY n DESC, latest DESC NULLS LAST, team_id NULLS LAST) AS chosen
        FROM (
            SELECT player_id, team_id, count(*) AS n, max(game_date) AS latest
            FROM stg_player_stats SEMI JOIN season_player_stats USING (player_id, match_id)
            WHERE position IS NOT NULL GROUP BY ALL
        )
        GROUP BY player_id
    )
    GROUP BY chosen
)
SELECT ('0x' || left(md5(slug), 15))::BIGINT AS team_key, team_name, count(*) AS matches,
    count(*) FILTER (at_home) AS home_matches, count(*) FILTER (is_swapped) AS swapped,
    coalesce(sum(points), 0)::BIGINT AS league_points, coalesce(any_value(players), 0) AS players
FROM outcomes LEFT JOIN squads USING (slug) LEFT JOIN ref_team ON team_id = slug
WHERE slug IS NOT NULL GROUP BY slug, team_name
