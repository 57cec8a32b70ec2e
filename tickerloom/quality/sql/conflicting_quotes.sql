WITH versioned AS (
    SELECT ticker, hour_key, count(*) AS versions FROM {{distinct_quotes}} GROUP BY ALL
)
SELECT ticker, hour_key, count(*) AS quote_count, versions,
    first(price ORDER BY arrival_seq) AS first_price,
    last(price ORDER BY arrival_seq) AS last_price,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price
FROM raw_quotes JOIN versioned USING (ticker, hour_key)
WHERE versions > 1
GROUP BY ALL
