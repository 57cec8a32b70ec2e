WITH delivered AS (
    SELECT *, received_at AS insertion_date, NULL::BIGINT AS batch_id
    FROM {{cleansed_quotes}}
    WHERE NOT {{_refused}} AND length(hour_key) <= 17
)
SELECT * FROM stock ANTI JOIN delivered USING (ticker, hour_key)
UNION ALL
SELECT * FROM {{_converted}}
