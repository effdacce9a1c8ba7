WITH own AS (
    SELECT * FROM dated_matches WHERE competition_id = '1eeade4d' AND date BETWEEN '2025-08-01' AND '2026-07-01'
),
members AS (
    SELECT source_team_id FROM ref_team WHERE source_team_id IN (SELECT unnest([home_team_id, away_team_id]) FROM own)
)
SELECT r.match_id, r.date,
    CASE
        WHEN r.date IS NULL THEN 'bad_date'
        WHEN r.date NOT BETWEEN '2025-08-01' AND '2026-07-01' THEN 'outside_window'
        WHEN d.match_id IS NULL THEN 'no_details'
        WHEN d.competition_id = '1eeade4d' THEN 'labelled'
        WHEN d.competition_id IS NOT NULL THEN 'other_competition'
        WHEN (d.home_team_id IN (FROM members) AND d.away_team_id IN (FROM members)) IS NOT TRUE THEN 'not_members'
        WHEN EXISTS (
            FROM own WHERE own.date = r.date
                AND list_sort([own.home_team_id, own.away_team_id]) = list_sort([d.home_team_id, d.away_team_id])
        ) THEN 'twin_of_labelled'
        ELSE 'rescued'
    END AS decision
FROM registry_dates r LEFT JOIN current_details d ON d.match_id = r.match_id
