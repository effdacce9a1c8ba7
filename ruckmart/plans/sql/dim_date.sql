SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d::DATE AS date_day,
    year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
    strftime(d, '%U')::BIGINT AS week_of_year, dayofweek(d) + 1 AS day_of_week, dayname(d) AS day_name,
    isodow(d) >= 6 AS is_weekend, round_id, season, competition, round_type
FROM generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days(d)
LEFT JOIN ref_rounds ON d BETWEEN start_date AND end_date
