WITH RECURSIVE prices AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY hour_key) AS step
    FROM {{_hourly_prices}}
),
smoothed (ticker, hour_key, price, step, ema_12, ema_26, gain, loss) AS (
    SELECT *, price, price, NULL::DOUBLE, NULL::DOUBLE FROM prices WHERE step = 1
    UNION ALL
    SELECT now.*,
        ema_12 + (now.price - ema_12) * 2 / 13,
        ema_26 + (now.price - ema_26) * 2 / 27,
        coalesce(
            (13 * gain + greatest(now.price - earlier.price, 0)) / 14,
            greatest(now.price - earlier.price, 0)
        ),
        coalesce(
            (13 * loss + greatest(earlier.price - now.price, 0)) / 14,
            greatest(earlier.price - now.price, 0)
        )
    FROM smoothed AS earlier
    JOIN prices AS now ON now.ticker = earlier.ticker AND now.step = earlier.step + 1
)
SELECT ticker, hour_key, price, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed
