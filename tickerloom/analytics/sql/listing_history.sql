WITH taken AS (
    SELECT ticker, hour_key, name, exchange_short, currency
    FROM stock
    WHERE name <> '' AND exchange_short <> '' AND currency <> ''
    QUALIFY row_number() OVER (
        PARTITION BY ticker, hour_key
        ORDER BY last_trade_time DESC NULLS LAST, name DESC, exchange_short DESC, currency DESC
    ) = 1
),
starts AS (
    SELECT * FROM taken
    QUALIFY [name, exchange_short, currency] IS DISTINCT FROM
        lag([name, exchange_short, currency]) OVER (PARTITION BY ticker ORDER BY hour_key)
)
SELECT ticker, (row_number() OVER timeline)::INTEGER AS version, name, exchange_short, currency,
    hour_key AS valid_from, lead(hour_key) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY ticker ORDER BY hour_key)
