WITH averaged AS (
    SELECT *,
        CASE WHEN count(*) OVER week = 5 THEN avg(close_price) OVER week END AS sma_5,
        CASE WHEN count(*) OVER month = 20 THEN avg(close_price) OVER month END AS sma_20
    FROM {{_daily_closes}}
    WINDOW week AS (PARTITION BY ticker ORDER BY day_key ROWS 4 PRECEDING),
        month AS (PARTITION BY ticker ORDER BY day_key ROWS 19 PRECEDING)
),
compared AS (SELECT *, (sma_5 > sma_20 * 1.000000001)::INTEGER AS above FROM averaged)
SELECT * EXCLUDE (above),
    CASE above - lag(above) OVER (PARTITION BY ticker ORDER BY day_key)
        WHEN 1 THEN 'buy'
        WHEN -1 THEN 'sell'
    END AS signal
FROM compared
