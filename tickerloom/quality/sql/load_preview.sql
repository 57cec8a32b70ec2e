WITH staged AS (
    SELECT hour_key, ticker, count(*) AS new_rows, list(DISTINCT price ORDER BY price) AS new_prices
    FROM staged_stock
    WHERE ticker IS NOT NULL AND hour_key IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT hour_key, ticker, count(*) AS old_rows, list(DISTINCT price ORDER BY price) AS old_prices
    FROM stock
    WHERE hour_key IN (SELECT hour_key FROM staged)
    GROUP BY ALL
)
SELECT hour_key,
    coalesce(sum(old_rows), 0)::BIGINT AS stored_rows,
    sum(new_rows)::BIGINT AS staged_rows,
    count(*) FILTER (old_rows IS NULL) AS new_tickers,
    count(old_rows + new_rows) AS matched_tickers,
    count(old_rows + new_rows) FILTER (old_prices IS DISTINCT FROM new_prices) AS repriced_tickers,
    coalesce(sum(old_rows) FILTER (new_rows IS NOT NULL), 0)::BIGINT AS overwritten_rows,
    coalesce(sum(old_rows) FILTER (new_rows IS NULL), 0)::BIGINT AS lost_rows
FROM staged FULL JOIN kept USING (hour_key, ticker)
GROUP BY hour_key
