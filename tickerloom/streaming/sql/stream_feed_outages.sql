WITH failed AS (
    SELECT run_id, received_at,
        received_at - lag(received_at) OVER (ORDER BY received_at) > INTERVAL 5 MINUTE AS starts
    FROM {{_responses}}
    WHERE status IS DISTINCT FROM 200 OR NOT readable
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (ORDER BY received_at) AS outage FROM failed)
SELECT min(received_at) AS first_failure, max(received_at) AS last_failure, count(*) AS failures,
    count(DISTINCT run_id) AS run_count
FROM numbered
GROUP BY outage
