WITH days AS (
    SELECT ticker, day_key, max(volume) AS volume FROM {{_session}} WHERE volume >= 0 GROUP BY ALL
)
SELECT *, median(volume::DOUBLE) OVER earlier AS baseline, volume / baseline AS ratio
FROM days
WINDOW earlier AS (PARTITION BY ticker ORDER BY day_key ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 10 AND baseline > 0 AND volume > 3 * baseline
