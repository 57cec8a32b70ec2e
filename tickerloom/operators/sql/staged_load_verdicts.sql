SELECT hour_key, count(*) AS row_count,
    count(*) FILTER ({{_refused}} OR hour_key IS NULL OR length(hour_key) > 17) AS broken_rows,
    broken_rows = 0 AS accepted
FROM staged_stock
GROUP BY hour_key
