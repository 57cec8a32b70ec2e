WITH taken AS (
    SELECT * FROM {{_session}}
    WHERE isfinite(day_change) AND day_change > -100 AND market_cap > 0 AND currency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, day_change DESC,
            market_cap DESC, currency DESC
    ) = 1
),
days AS (
    SELECT currency, day_key, count(*) AS members,
        sum(day_change * market_cap) / sum(market_cap) AS index_change
    FROM taken
    GROUP BY ALL
)
SELECT *,
    100 * product(1 + index_change / 100) OVER (PARTITION BY currency ORDER BY day_key)
        AS index_level
FROM days
