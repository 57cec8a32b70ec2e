SELECT *, lag(hour_key) OVER timeline AS previous_hour_key,
    lag(price) OVER timeline AS previous_price,
    price / previous_price - 1 AS simple_return, ln(price / previous_price) AS log_return
FROM {{_hourly_prices}}
WINDOW timeline AS (PARTITION BY ticker ORDER BY hour_key)
