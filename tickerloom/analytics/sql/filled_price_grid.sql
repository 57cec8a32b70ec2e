WITH priced AS (SELECT * FROM {{_hourly_prices}} JOIN {{_hours}} USING (hour_key))
SELECT ticker, hours.hour_key, arg_max(price, priced.step) AS price,
    max(priced.hour_key) AS source_hour_key, min(hours.step - priced.step) AS age
FROM priced JOIN {{_hours}} AS hours ON hours.step >= priced.step
GROUP BY ALL
