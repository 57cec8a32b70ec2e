SELECT {{_side}} AS side, ticker, hour_key, price
FROM stock
WHERE side IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY side ORDER BY CASE WHEN side = 'sell' THEN -price ELSE price END, ticker, hour_key
) = 1
