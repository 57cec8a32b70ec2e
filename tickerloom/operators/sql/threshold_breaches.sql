SELECT arrival_seq, hour_key, ticker, {{_side}} AS side, price,
    CASE WHEN side = 'sell' THEN price - 50 ELSE 1 - price END AS excess
FROM raw_quotes
WHERE side IS NOT NULL
