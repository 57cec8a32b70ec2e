-- The quotes of every readable response, whatever its status.
SELECT run_id, group_id, status, pos::INTEGER AS pos,
    item ->> 'ticker' AS ticker,
    item ->> 'name' AS name,
    item ->> 'exchange_short' AS exchange_short,
    item ->> 'exchange_long' AS exchange_long,
    item ->> 'mic_code' AS mic_code,
    item ->> 'currency' AS currency,
    TRY_CAST(item ->> 'price' AS DOUBLE) AS price,
    TRY_CAST(item ->> 'day_high' AS DOUBLE) AS day_high,
    TRY_CAST(item ->> 'day_low' AS DOUBLE) AS day_low,
    TRY_CAST(item ->> 'day_open' AS DOUBLE) AS day_open,
    TRY_CAST(item ->> 'week_52_high' AS DOUBLE) AS week_52_high,
    TRY_CAST(item ->> 'week_52_low' AS DOUBLE) AS week_52_low,
    item ->> 'market_cap' AS market_cap,
    TRY_CAST(item ->> 'previous_close_price' AS DOUBLE) AS previous_close_price,
    item ->> 'previous_close_price_time' AS previous_close_price_time,
    TRY_CAST(item ->> 'day_change' AS DOUBLE) AS day_change,
    TRY_CAST(item ->> 'volume' AS BIGINT) AS volume,
    TRY_CAST(item ->> 'is_extended_hours_price' AS BOOLEAN) AS is_extended_hours_price,
    item ->> 'last_trade_time' AS last_trade_time
FROM (
    SELECT run_id, group_id, status, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
    FROM {{_responses}}
    WHERE readable
)
