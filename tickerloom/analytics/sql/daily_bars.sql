SELECT ticker, day_key,
    first(price ORDER BY hour_key, last_trade_time NULLS FIRST, price) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY hour_key, last_trade_time NULLS FIRST, price) AS close_price,
    max(volume) FILTER (volume >= 0) AS volume, count(DISTINCT hour_key) AS snapshots
FROM {{_session}}
WHERE isfinite(price) AND price > 0
GROUP BY ALL
