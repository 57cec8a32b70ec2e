SELECT hour_key, {{_side}} AS side, run_id, ticker, price,
    CASE side
        WHEN 'sell' THEN 'Sell alert: price above the ceiling'
        ELSE 'Buy alert: price below the floor'
    END AS subject,
    ticker || ' is quoted at ' || price AS body
FROM {{_quotes}} JOIN {{run_verdicts}} USING (run_id)
WHERE applied AND side IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hour_key, side ORDER BY CASE WHEN side = 'sell' THEN -price ELSE price END, ticker
) = 1
