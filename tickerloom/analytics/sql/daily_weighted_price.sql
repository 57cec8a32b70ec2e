WITH taken AS (
    SELECT ticker, day_key, hour_key, price, volume
    FROM {{_session}}
    WHERE isfinite(price) AND price > 0 AND volume >= 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, hour_key
        ORDER BY last_trade_time DESC NULLS LAST, volume DESC, price DESC
    ) = 1
),
weighted AS (
    SELECT *, greatest(0, volume - coalesce(max(volume) OVER earlier, 0)) AS weight
    FROM taken
    WINDOW earlier AS (
        PARTITION BY ticker, day_key ORDER BY hour_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT ticker, day_key, sum(weight)::BIGINT AS traded,
    sum(price * weight) / nullif(sum(weight), 0) AS weighted_price
FROM weighted
GROUP BY ALL
