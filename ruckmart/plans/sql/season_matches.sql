SELECT m.* REPLACE (
        '1eeade4d' AS competition_id,
        if(decision = 'labelled', competition, min(competition) FILTER (decision = 'labelled') OVER ()) AS competition
    ),
    decision = 'rescued' AS rescued
FROM dated_matches m JOIN scope_decisions USING (match_id)
WHERE decision IN ('labelled', 'rescued')
