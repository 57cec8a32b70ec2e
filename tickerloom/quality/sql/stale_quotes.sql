WITH aged AS (
    SELECT ticker, hour_key, (epoch_us(received_at) - epoch_us({{_trade_time}})) / 1e6 AS age
    FROM raw_quotes
    WHERE ticker IS NOT NULL AND age IS NOT NULL
)
SELECT ticker, count(*) AS quote_count, count(*) FILTER (age > 3600) AS stale_count,
    max(age) AS max_age_seconds,
    min(hour_key) FILTER (age > 3600) AS first_stale_hour,
    max(hour_key) FILTER (age > 3600) AS last_stale_hour
FROM aged
GROUP BY ticker
HAVING stale_count > 0
