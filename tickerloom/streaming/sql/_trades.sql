SELECT * REPLACE ({{_trade_time}} AS last_trade_time)
FROM raw_quotes
WHERE ticker IS NOT NULL AND isfinite(price) AND price > 0 AND {{_trade_time}} IS NOT NULL
