WITH waits AS (
    SELECT DISTINCT run_id, group_id, (epoch_us(received_at) - epoch_us(started_at)) / 1e6 AS wait,
        date_trunc('hour', received_at) > date_trunc('hour', started_at) AS is_late
    FROM api_responses JOIN load_runs USING (run_id)
)
SELECT run_id, count(*) AS responses, count(*) FILTER (is_late) AS after_hour,
    median(wait) AS median_seconds, quantile_cont(wait, 0.95) AS p95_seconds,
    max(wait) AS max_seconds
FROM waits
GROUP BY run_id
