WITH delivered AS (
    SELECT *, TIMESTAMP '2024-03-15' AS insertion_date, NULL::BIGINT AS batch_id FROM raw_quotes
)
SELECT * FROM {{_converted}}
