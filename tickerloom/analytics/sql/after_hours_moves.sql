WITH closes AS (
    SELECT ticker, day_key, hour_key, price
    FROM {{_session}}
    WHERE isfinite(price) AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, price DESC
    ) = 1
)
SELECT closes.ticker, day_key, closes.price AS close_price, stock.hour_key AS after_hour_key,
    stock.price AS after_price, stock.price / closes.price - 1 AS move
FROM closes
JOIN stock ON stock.ticker = closes.ticker AND stock.hour_key[:10] = day_key
WHERE is_extended_hours_price AND stock.hour_key > closes.hour_key
    AND isfinite(stock.price) AND stock.price > 0
QUALIFY row_number() OVER (
    PARTITION BY closes.ticker, day_key
    ORDER BY stock.hour_key DESC, last_trade_time DESC NULLS LAST, stock.price DESC
) = 1
