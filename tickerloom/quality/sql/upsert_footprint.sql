WITH wanted AS (SELECT 64 AS ranges),
incoming AS (SELECT ticker, hour_key FROM {{_valid_staged}}),
both_sides AS (
    SELECT ticker, hour_key, false AS is_new,
        EXISTS (FROM incoming i WHERE i.ticker = s.ticker AND i.hour_key = s.hour_key) AS is_replaced
    FROM stock s
    WHERE hour_key IN (SELECT hour_key FROM incoming)
    UNION ALL
    SELECT ticker, hour_key, true, false FROM incoming
),
placed AS (
    SELECT *, (SELECT count(*) FROM {{_ticker_bounds}} WHERE bound <= b.ticker)::INTEGER AS key_range
    FROM both_sides b
)
SELECT hour_key, key_range, min(ticker) AS first_ticker, max(ticker) AS last_ticker,
    count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (is_replaced) AS replaced_rows,
    CASE WHEN replaced_rows > 0 THEN 'rewrite' WHEN new_rows > 0 THEN 'append' ELSE 'none' END AS action
FROM placed
GROUP BY hour_key, key_range
