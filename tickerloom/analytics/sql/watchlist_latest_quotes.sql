SELECT ord, symbol, ticker, hour_key, last_trade_time, price, currency
FROM watchlist
LEFT JOIN (SELECT * FROM stock WHERE isfinite(price) AND price > 0)
    ON ticker = translate(trim(symbol, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
QUALIFY row_number() OVER (
    PARTITION BY ord
    ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, price DESC, currency DESC NULLS LAST
) = 1
