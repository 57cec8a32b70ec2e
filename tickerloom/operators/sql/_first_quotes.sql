SELECT * FROM raw_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, hour_key ORDER BY arrival_seq) = 1
