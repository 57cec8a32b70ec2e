WITH sided AS (
    SELECT *, {{_side}} AS side, hour_key = max(hour_key) OVER (PARTITION BY ticker) AS is_last,
        row_number() OVER (PARTITION BY ticker ORDER BY hour_key)
            - row_number() OVER (PARTITION BY ticker, side ORDER BY hour_key) AS episode
    FROM {{_hourly_prices}}
)
SELECT ticker, min(hour_key) AS first_hour_key, max(hour_key) AS last_hour_key, side,
    count(*) AS hour_count,
    CASE side WHEN 'sell' THEN max(price) ELSE min(price) END AS extreme_price,
    bool_or(is_last) AS ongoing
FROM sided
WHERE side IS NOT NULL
GROUP BY ticker, side, episode
