WITH prices AS (
    SELECT ticker, hour_key, price FROM {{_valid_staged}} WHERE price > 0 AND isfinite(price)
),
records AS (
    SELECT ticker, min(price) AS low, max(price) AS high
    FROM stock
    WHERE price > 0 AND isfinite(price)
    GROUP BY ticker
)
SELECT ticker, hour_key, 'low' AS side, min(price) AS price, low AS record
FROM prices JOIN records USING (ticker)
WHERE prices.price < low
GROUP BY ALL
UNION ALL
SELECT ticker, hour_key, 'high', max(price), high
FROM prices JOIN records USING (ticker)
WHERE price > high
GROUP BY ALL
