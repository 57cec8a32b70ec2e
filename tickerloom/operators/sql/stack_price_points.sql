SELECT ticker, hour_key, 'trade' AS kind, last_trade_time AS price_time, price FROM stock
UNION ALL
SELECT ticker, hour_key, 'previous_close', previous_close_price_time, previous_close_price
FROM stock
