WITH quotes AS (
    SELECT arrival_seq, ticker, hour_key, {{_missing_fields}} AS missing FROM raw_quotes
)
SELECT arrival_seq, ticker, hour_key, array_to_string(missing, ',') AS missing_fields,
    bool_or(len(missing) = 0) OVER same_key AS complete_later
FROM quotes
WINDOW same_key AS (PARTITION BY ticker, hour_key)
QUALIFY arrival_seq = min(arrival_seq) OVER same_key AND len(missing) > 0
