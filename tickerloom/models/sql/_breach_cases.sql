WITH closes AS (
    SELECT ticker, hour_key[:10] AS day_key, price
    FROM stock
    WHERE day_low > 0 AND price BETWEEN day_low AND day_high AND isfinite(day_high)
        AND is_extended_hours_price IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, price DESC
    ) = 1
)
SELECT ticker, day_key, lag(price) OVER (PARTITION BY ticker ORDER BY day_key) AS previous_close,
    price > 50 OR price < 1 AS breached
FROM closes
QUALIFY previous_close BETWEEN 1 AND 50 AND dense_rank() OVER (ORDER BY day_key DESC) <= 5
