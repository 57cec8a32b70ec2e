SELECT ticker, time_bucket(INTERVAL 4 HOUR, last_trade_time) AS window_start,
    first(price ORDER BY last_trade_time, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY last_trade_time, price) AS close_price, count(*) AS trades
FROM (SELECT DISTINCT ticker, last_trade_time, price FROM {{_trades}})
GROUP BY ALL
