SELECT match_id, team_id, tries, penalty_tries, s.team_score - derived_score AS gap,
    CASE gap WHEN 2 * penalty_tries THEN 'included' WHEN 7 * penalty_tries THEN 'separate' ELSE 'unclear' END
        AS verdict,
    verdict = 'included' AND tries < 4 AND tries + penalty_tries >= 4 AS bonus_double_counted
FROM team_match_scores s JOIN team_match_stats USING (match_id, team_id)
WHERE gap IS NOT NULL AND penalty_tries > 0
