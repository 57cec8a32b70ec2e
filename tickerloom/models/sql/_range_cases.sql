WITH ranges AS (
    SELECT ticker, hour_key[:10] AS day_key, (day_high - day_low) / day_low AS actual
    FROM stock
    WHERE isfinite(day_high) AND day_high >= day_low AND day_low > 0
        AND is_extended_hours_price IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, day_high DESC, day_low DESC
    ) = 1
)
SELECT *, lag(actual) OVER (PARTITION BY ticker ORDER BY day_key) AS previous
FROM ranges
QUALIFY previous IS NOT NULL AND dense_rank() OVER (ORDER BY day_key DESC) <= 5
