SELECT DISTINCT * EXCLUDE (arrival_seq, received_at) FROM raw_quotes
