WITH tallied AS (
    SELECT run_id, started_at, hour_key, batch_id,
        count(group_id) AS responses,
        count(group_id) FILTER (status IS DISTINCT FROM 200) AS bad_status,
        count(*) FILTER (status = 200 AND NOT readable) AS unreadable,
        coalesce(sum(len(items)) FILTER (status = 200 AND readable), 0)::BIGINT AS quote_count
    FROM {{_runs}} LEFT JOIN {{_responses}} USING (run_id)
    GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE
            WHEN hour_key IS NULL THEN 'bad_date'
            WHEN responses = 0 THEN 'no_responses'
            WHEN bad_status > 0 THEN 'bad_status'
            WHEN unreadable > 0 THEN 'unreadable'
            WHEN run_id IN (SELECT run_id FROM {{_quotes}} WHERE {{_refused}}) THEN 'constraint'
            ELSE 'ok'
        END AS verdict
    FROM tallied
)
SELECT * EXCLUDE (started_at),
    verdict = 'ok' AND row_number() OVER (
        PARTITION BY hour_key, verdict ORDER BY started_at DESC, run_id DESC
    ) = 1 AS applied
FROM judged
