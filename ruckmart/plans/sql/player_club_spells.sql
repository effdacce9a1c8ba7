WITH votes AS (
    SELECT player_id, try_strptime(game_date::TEXT, '%Y%m%d')::DATE AS played, m.team_id AS slug, count(*) AS n
    FROM stg_player_stats JOIN ref_team_name_mapping m ON source_team_name = team
    WHERE player_id <> '00000000' AND m.team_id IS NOT NULL AND game_date BETWEEN 10000000 AND 99999999
    GROUP BY ALL
),
days AS (SELECT player_id, played, first(slug ORDER BY n DESC, slug) AS slug FROM votes
    WHERE played IS NOT NULL GROUP BY ALL),
spells AS (
    SELECT player_id, slug, min(played) AS valid_from, count(*) AS match_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY played)
            - row_number() OVER (PARTITION BY player_id, slug ORDER BY played) AS island
        FROM days
    )
    GROUP BY player_id, slug, island
)
SELECT player_id, row_number() OVER career AS spell_no, slug AS team_id, valid_from,
    lead(valid_from) OVER career AS valid_to, match_days
FROM spells WINDOW career AS (PARTITION BY player_id ORDER BY valid_from)
