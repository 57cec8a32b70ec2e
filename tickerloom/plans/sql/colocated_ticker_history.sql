WITH history AS (
    SELECT * FROM stock
    UNION ALL BY NAME
    SELECT * FROM {{_valid_staged}} WHERE hour_key NOT IN (SELECT hour_key FROM stock)
),
listed AS (
    SELECT ticker, count(*) AS row_count, count(DISTINCT hour_key) AS hours,
        min(hour_key) AS first_hour, max(hour_key) AS last_hour,
        list(price ORDER BY hour_key, last_trade_time NULLS FIRST, price)
            FILTER (price > 0 AND isfinite(price)) AS prices
    FROM history
    GROUP BY ticker
)
SELECT * EXCLUDE (prices), prices[1] AS first_price, prices[-1] AS last_price,
    list_min(prices) AS low_price, list_max(prices) AS high_price,
    coalesce(len(list_filter(prices, lambda price, n: n > 1 AND price <> prices[n - 1])), 0)
        AS price_changes
FROM listed
