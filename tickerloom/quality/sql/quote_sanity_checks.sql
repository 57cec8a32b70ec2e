WITH finite AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price) THEN price END AS price,
        CASE WHEN isfinite(day_low) THEN day_low END AS day_low,
        CASE WHEN isfinite(day_high) THEN day_high END AS day_high,
        CASE WHEN isfinite(day_avg) THEN day_avg END AS day_avg,
        CASE WHEN isfinite(price_percentage) THEN price_percentage END AS price_percentage
    )
    FROM stock
),
tested AS (
    SELECT hour_key, ticker, unnest([
        CASE WHEN price <= 0 THEN 'price_not_positive' END,
        CASE WHEN day_low > day_high THEN 'range_inverted' END,
        CASE WHEN NOT is_extended_hours_price AND (price < day_low OR price > day_high)
            THEN 'price_outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN last_trade_time > insertion_date THEN 'trade_after_load' END,
        CASE WHEN (day_avg IS NULL) <> (day_high + day_low IS NULL)
            OR abs(day_avg - (day_high + day_low) / 2) > 0.000001 THEN 'day_avg_wrong' END,
        CASE WHEN (price_percentage IS NULL) <> (price IS NULL)
            OR abs(price_percentage - price * 100) > 0.000001 THEN 'price_percentage_wrong' END
    ]) AS rule
    FROM finite
)
SELECT hour_key, rule, count(*) AS row_count, count(DISTINCT ticker) AS tickers
FROM tested
WHERE rule IS NOT NULL
GROUP BY ALL
