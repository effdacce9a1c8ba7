WITH histories AS (
    SELECT team_id, string_agg(result, '' ORDER BY match_day, match_id) AS letters,
        list(match_day ORDER BY match_day) AS days
    FROM club_results GROUP BY team_id
)
SELECT team_id,
    coalesce(length(list_max(regexp_extract_all(letters, 'W+'))), 0) AS longest_winning,
    CASE WHEN longest_winning > 0 THEN days[strpos(letters, repeat('W', longest_winning))] END AS winning_from,
    list_max([length(run) FOR run IN string_split(letters, 'L')]) AS longest_unbeaten,
    coalesce(length(list_max(regexp_extract_all(letters, 'L+'))), 0) AS longest_losing,
    right(letters, 1) AS current_result,
    length(letters) - length(rtrim(letters, current_result)) AS current_length
FROM histories
