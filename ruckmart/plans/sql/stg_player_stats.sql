SELECT p.* EXCLUDE (player_name) REPLACE (coalesce(fix.corrected, p.name) AS name)
FROM player_source_rows p
LEFT JOIN (VALUES
    ('afcb69ea', 'Jorvel Tannick', 'Jorvel Annick'),
    ('8861a1f7', 'Bex Olmarrow', 'Bexander Olmarrow'),
    ('00000000', 'TBC', 'Unlisted Player')
) fix(id, wrong, corrected) ON p.player_id = fix.id AND p.name = fix.wrong
WHERE CASE p.player_id
    WHEN 'daa26ade' THEN p.team_id <> '246eeb15'
    WHEN '00000000' THEN p.name <> 'Team Total'
    ELSE true
END
