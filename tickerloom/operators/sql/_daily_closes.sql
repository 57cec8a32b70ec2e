SELECT ticker, day_key, price AS close_price
FROM {{_session}}
WHERE isfinite(price) AND price > 0
QUALIFY row_number() OVER (
    PARTITION BY ticker, day_key
    ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, price DESC
) = 1
