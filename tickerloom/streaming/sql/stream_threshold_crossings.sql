WITH zoned AS (
    SELECT *,
        CASE WHEN price > 50 THEN 'high' WHEN price < 1 THEN 'low' ELSE 'normal' END AS to_zone
    FROM raw_quotes
    WHERE ticker IS NOT NULL AND NOT isnan(price)
)
SELECT arrival_seq, ticker, hour_key, price,
    lag(to_zone, 1, 'normal') OVER (PARTITION BY ticker ORDER BY hour_key, arrival_seq)
        AS from_zone,
    to_zone
FROM zoned
QUALIFY from_zone <> to_zone
