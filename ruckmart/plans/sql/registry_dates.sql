-- Each registered match with its trusted date, null where the text is unusable.
SELECT match_id,
    CASE
        WHEN starts_with(date, '0000') THEN NULL
        WHEN regexp_full_match(date, '\d{8}') THEN try_strptime(date, '%Y%m%d')
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
    END AS date
FROM match_registry
