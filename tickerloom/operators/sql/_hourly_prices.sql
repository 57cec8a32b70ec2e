SELECT ticker, hour_key, price
FROM stock
WHERE isfinite(price) AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY ticker, hour_key ORDER BY last_trade_time DESC NULLS LAST, price DESC
) = 1
