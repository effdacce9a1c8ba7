WITH matches AS (SELECT match_id, year(date) - (month(date) < 8)::INT AS season, * EXCLUDE (match_id)
    FROM stg_match_details),
labelled AS (FROM matches WHERE competition_id IS NOT NULL),
places AS (
    SELECT season, competition_id, id, count(*) AS n
    FROM (SELECT season, competition_id, unnest([home_team_id, away_team_id]) AS id FROM labelled) GROUP BY ALL
),
rescues AS (
    SELECT match_id, first(h.competition_id ORDER BY h.n + a.n DESC, h.competition_id) AS chosen
    FROM matches m
    JOIN places h ON h.season = m.season AND h.id = home_team_id
    JOIN places a ON a.season = m.season AND a.id = away_team_id AND a.competition_id = h.competition_id
    WHERE m.competition_id IS NULL GROUP BY match_id
)
SELECT *, false AS rescued FROM labelled
UNION ALL
SELECT m.* REPLACE (
    chosen AS competition_id,
    (SELECT min(l.competition) FROM labelled l WHERE l.season = m.season AND l.competition_id = chosen) AS competition
), true
FROM matches m JOIN rescues USING (match_id)
