WITH firsts AS (
    SELECT * FROM {{_quotes}}
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY group_id, pos) = 1
),
kept AS (SELECT * FROM firsts WHERE len({{_missing_fields}}) = 0),
delivered AS (
    SELECT kept.*, started_hour AS hour_key, batch_id, started_at AS insertion_date
    FROM kept JOIN {{_runs}} USING (run_id)
    WHERE run_id NOT IN (SELECT run_id FROM {{_responses}} WHERE NOT readable)
        AND run_id NOT IN (SELECT run_id FROM kept WHERE {{_refused}})
    QUALIFY row_number() OVER (
        PARTITION BY ticker, started_hour ORDER BY started_at DESC, run_id DESC
    ) = 1
)
SELECT * FROM stock ANTI JOIN delivered USING (ticker, hour_key)
UNION ALL
SELECT * FROM {{_converted}}
