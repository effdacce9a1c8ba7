SELECT * FROM club_results
WHERE EXISTS (
    FROM ref_rounds WHERE competition = 'League' AND round_type = 'normal' AND match_day BETWEEN start_date AND end_date
)
