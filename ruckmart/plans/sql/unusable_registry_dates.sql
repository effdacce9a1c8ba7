SELECT r.* FROM match_registry r JOIN registry_dates d USING (match_id) WHERE d.date IS NULL
