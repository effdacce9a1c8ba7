SELECT match_id,
    first(match_id) OVER (fixture ORDER BY label_agrees DESC, match_id) AS kept_match_id,
    match_id = kept_match_id AS is_kept,
    count(*) OVER fixture AS records
FROM stg_match_details JOIN resolve_home_side USING (match_id)
WINDOW fixture AS (
    PARTITION BY date,
        if(home_slug || away_slug IS NULL, [], list_sort([home_slug, away_slug])),
        if(home_score + away_score IS NULL, [], list_sort([round(home_score), round(away_score)]))
)
