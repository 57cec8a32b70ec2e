WITH checked AS (
    SELECT batch_id, ticker, hour_key, unnest([
        {column_name: 'ticker', text: ticker, max_length: 10},
        {column_name: 'hour_key', text: hour_key, max_length: 17},
        {column_name: 'name', text: name, max_length: 100},
        {column_name: 'exchange_short', text: exchange_short, max_length: 20},
        {column_name: 'exchange_long', text: exchange_long, max_length: 100},
        {column_name: 'mic_code', text: mic_code, max_length: 100},
        {column_name: 'currency', text: currency, max_length: 10}
    ], recursive := true)
    FROM staged_stock
)
SELECT batch_id, ticker, hour_key, column_name,
    CASE WHEN text IS NULL THEN 'not_null' ELSE 'max_length' END AS rule,
    length(text)::INTEGER AS value_length
FROM checked
WHERE length(text) > max_length OR text IS NULL AND column_name IN ('ticker', 'hour_key')
