SELECT hour_key, row_number() OVER (ORDER BY hour_key) AS step
FROM (SELECT DISTINCT hour_key FROM stock)
