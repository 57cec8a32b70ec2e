WITH alerts AS (
    SELECT hour_key, {{_side}} AS side, ticker, price
    FROM {{_hourly_prices}}
    WHERE side IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hour_key, side
        ORDER BY CASE WHEN side = 'sell' THEN -price ELSE price END, ticker
    ) = 1
)
SELECT alerts.*, later.hour_key AS outcome_hour_key, later.price AS outcome_price,
    later.price / alerts.price - 1 AS move,
    CASE side WHEN 'sell' THEN later.price < alerts.price ELSE later.price > alerts.price END
        AS paid_off
FROM alerts
LEFT JOIN {{_hourly_prices}} AS later
    ON later.ticker = alerts.ticker AND later.hour_key[:10] > alerts.hour_key[:10]
QUALIFY row_number() OVER (PARTITION BY alerts.hour_key, side ORDER BY later.hour_key) = 1
