WITH fields AS (
    SELECT hour_key, arrival_seq,
        unnest(['market_cap', 'previous_close_price_time', 'last_trade_time']) AS field_name,
        unnest([market_cap, previous_close_price_time, last_trade_time]) AS text,
        unnest([
            {{_market_cap}} IS NOT NULL, {{_close_time}} IS NOT NULL, {{_trade_time}} IS NOT NULL
        ]) AS valid
    FROM raw_quotes
)
SELECT hour_key, field_name,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (valid) AS valid_count,
    count(text) FILTER (NOT valid) AS invalid_count,
    arg_min(text, arrival_seq) FILTER (text IS NOT NULL AND NOT valid) AS example
FROM fields
GROUP BY ALL
