WITH counts AS (
    SELECT column_name, if(column_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell) AS value, count(*) AS n
    FROM (SELECT COLUMNS(*)::TEXT FROM player_source_rows) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE player_stats) USING (column_name)
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS present,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    max(length(value)) FILTER (column_type = 'VARCHAR') AS max_length
FROM (DESCRIBE player_stats) LEFT JOIN counts USING (column_name)
WHERE column_name <> 'landed_at'
GROUP BY column_name
