WITH taken AS (
    SELECT * FROM {{_session}}
    WHERE isfinite(day_change) AND exchange_short IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, day_change DESC,
            exchange_short DESC
    ) = 1
),
counted AS (
    SELECT exchange_short, day_key, count(*) FILTER (day_change > 0) AS advancers,
        count(*) FILTER (day_change < 0) AS decliners, count(*) FILTER (day_change = 0) AS unchanged
    FROM taken
    GROUP BY ALL
)
SELECT *,
    (sum(advancers - decliners) OVER (PARTITION BY exchange_short ORDER BY day_key))::BIGINT
        AS advance_decline
FROM counted
