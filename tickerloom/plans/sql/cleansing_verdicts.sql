WITH firsts AS (
    SELECT run_id, len({{_missing_fields}}) = 0 AS is_complete, {{_refused}} AS is_refused
    FROM {{_quotes}}
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker ORDER BY group_id, pos) = 1
)
SELECT run_id, started_at, started_hour AS hour_key, batch_id,
    CASE
        WHEN run_id IN (SELECT run_id FROM {{_responses}} WHERE NOT readable) THEN 'unreadable'
        WHEN bool_or(is_complete AND is_refused) THEN 'constraint'
        ELSE 'ok'
    END AS verdict,
    count(*) FILTER (is_complete) AS kept, count(*) FILTER (NOT is_complete) AS rejected
FROM {{_runs}} LEFT JOIN firsts USING (run_id)
GROUP BY run_id, started_at, started_hour, batch_id
