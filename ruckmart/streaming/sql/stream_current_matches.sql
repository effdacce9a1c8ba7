SELECT * FROM current_details
JOIN (SELECT match_id, count(DISTINCT landed_at) AS deliveries FROM match_details GROUP BY match_id) USING (match_id)
