WITH hours AS {{_hours}},
priced AS (
    SELECT step, ticker, list(DISTINCT price ORDER BY price) AS prices
    FROM stock JOIN hours USING (hour_key)
    GROUP BY ALL
),
compared AS (
    SELECT step, now.prices AS new_prices, earlier.prices AS old_prices
    FROM priced AS now
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM priced) AS earlier USING (step, ticker)
)
SELECT hours.hour_key, previous.hour_key AS previous_hour_key,
    count(*) FILTER (old_prices IS NULL) AS added,
    count(*) FILTER (new_prices IS NULL) AS dropped,
    count(old_prices) FILTER (new_prices IS NOT NULL AND old_prices IS DISTINCT FROM new_prices)
        AS repriced,
    count(*) FILTER (old_prices IS NOT DISTINCT FROM new_prices) AS unchanged
FROM compared
JOIN hours ON hours.step = compared.step
JOIN hours AS previous ON previous.step = compared.step - 1
GROUP BY ALL
