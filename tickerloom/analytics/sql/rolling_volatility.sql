WITH moves AS (
    SELECT ticker, day_key,
        ln(close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY day_key)) AS move
    FROM {{_daily_closes}}
)
SELECT ticker, day_key, (count(*) OVER recent)::INTEGER AS n,
    stddev_samp(move) OVER recent * sqrt(252) AS volatility
FROM moves
WHERE move IS NOT NULL
WINDOW recent AS (PARTITION BY ticker ORDER BY day_key ROWS 19 PRECEDING)
