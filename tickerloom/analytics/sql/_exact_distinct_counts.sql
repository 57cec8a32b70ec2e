-- The true values of the counts that the daily summaries estimate.
WITH seen AS (
    SELECT day_key, hour_key[:10] = day_key AS that_day, ticker,
        CASE WHEN last_trade_time IS NOT NULL THEN (ticker, last_trade_time) END AS trade
    FROM (SELECT DISTINCT hour_key[:10] AS day_key FROM stock)
    JOIN stock ON hour_key[:10] <= day_key
)
SELECT day_key, count(*) FILTER (that_day) AS row_count,
    count(DISTINCT ticker) FILTER (that_day) AS tickers,
    count(DISTINCT trade) FILTER (that_day) AS trades,
    count(DISTINCT ticker) AS tickers_to_date, count(DISTINCT trade) AS trades_to_date
FROM seen
GROUP BY day_key
ORDER BY day_key
