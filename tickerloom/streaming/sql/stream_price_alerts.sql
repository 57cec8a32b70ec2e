SELECT hour_key, {{_side}} AS side, ticker, price
FROM raw_quotes
WHERE ticker IS NOT NULL AND side IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hour_key, side ORDER BY CASE WHEN side = 'sell' THEN -price ELSE price END, ticker
) = 1
