SELECT match_id, r.date, d.* EXCLUDE (match_id, landed_at)
FROM current_details d JOIN registry_dates r USING (match_id)
WHERE r.date IS NOT NULL
