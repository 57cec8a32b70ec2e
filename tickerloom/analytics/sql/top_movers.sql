SELECT day_key, CASE WHEN day_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
    (row_number() OVER (PARTITION BY day_key, side ORDER BY abs(day_change) DESC, ticker))::INTEGER
        AS place,
    ticker, day_change
FROM {{_daily_changes}}
WHERE day_change <> 0
QUALIFY place <= 10
