WITH candidates AS (
    SELECT 'sell' AS side, unnest([10, 20, 50, 100, 200, 500, 1000])::DOUBLE AS threshold
    UNION ALL
    SELECT 'buy', unnest([0.1, 0.5, 1, 2, 5])::DOUBLE
)
SELECT side, threshold, count(DISTINCT hour_key) AS alert_hours, count(DISTINCT ticker) AS tickers,
    count(DISTINCT (ticker, hour_key)) FILTER (ticker IS NOT NULL) AS ticker_hours
FROM candidates
LEFT JOIN (SELECT * FROM stock WHERE NOT isnan(price))
    ON CASE side WHEN 'sell' THEN price > threshold ELSE price < threshold END
GROUP BY ALL
