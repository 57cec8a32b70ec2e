WITH outcomes AS (
    SELECT *, status IS DISTINCT FROM 200 OR NOT readable AS has_failed,
        unnest([0, 15, 30, 45]) AS minutes_earlier
    FROM {{_responses}}
)
SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(minutes_earlier) AS window_start,
    count(*) AS responses, count(*) FILTER (has_failed) AS failed,
    count(*) FILTER (status = 429) AS rate_limited,
    coalesce(sum(len(items)) FILTER (NOT has_failed), 0)::BIGINT AS quote_count
FROM outcomes
GROUP BY ALL
