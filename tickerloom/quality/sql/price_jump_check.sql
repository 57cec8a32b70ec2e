SELECT arrival_seq, raw.ticker, raw.hour_key, raw.price, kept.hour_key AS stored_hour_key,
    kept.price AS stored_price, raw.price / kept.price AS ratio
FROM raw_quotes AS raw
JOIN {{_hourly_prices}} AS kept ON kept.ticker = raw.ticker AND kept.hour_key < raw.hour_key
WHERE isfinite(raw.price) AND raw.price > 0
QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY kept.hour_key DESC) = 1
    AND (ratio > 1.1 OR ratio < 0.9)
