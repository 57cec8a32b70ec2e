WITH closes AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY day_key) AS peak
    FROM {{_daily_closes}}
),
troughs AS (
    SELECT ticker, peak, close_price / peak AS ratio,
        CASE WHEN ratio < 1 THEN day_key END AS trough_day
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ratio, day_key) = 1
)
SELECT ticker, 1 - ratio AS drawdown,
    min(day_key) FILTER (day_key < trough_day AND close_price = troughs.peak) AS peak_day,
    trough_day,
    min(day_key) FILTER (day_key > trough_day AND close_price >= troughs.peak) AS recovery_day
FROM troughs JOIN closes USING (ticker)
GROUP BY ALL
