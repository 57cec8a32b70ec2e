WITH taken AS (
    SELECT * FROM {{_session}}
    WHERE isfinite(price) AND price > 0 AND currency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, price DESC,
            volume DESC NULLS LAST, market_cap DESC NULLS LAST, currency DESC,
            exchange_short DESC NULLS LAST
    ) = 1
),
levelled AS (
    SELECT *, 'exchange' AS level FROM taken
    UNION ALL
    SELECT * REPLACE (NULL AS exchange_short), 'currency' FROM taken
)
SELECT day_key, currency, level, exchange_short, count(*) AS tickers,
    coalesce(sum(market_cap) FILTER (market_cap > 0), 0)::DECIMAL(38, 0) AS total_market_cap,
    coalesce(sum(price * volume) FILTER (volume > 0), 0) AS turnover
FROM levelled
GROUP BY ALL
