SELECT ticker, avg(ln(price)) AS log_price, avg(ln(volume)) AS log_volume,
    avg(abs(day_change)) AS mean_move
FROM stock
WHERE isfinite(price) AND price > 0 AND volume > 0 AND isfinite(day_change)
GROUP BY ticker
