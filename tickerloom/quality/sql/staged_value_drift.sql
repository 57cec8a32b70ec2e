WITH measured AS (
    SELECT hour_key AS source, is_own,
        unnest(['price', 'market_cap', 'day_change', 'volume']) AS column_name,
        unnest([price, market_cap::DOUBLE, day_change, volume::DOUBLE]) AS x
    FROM (
        SELECT *, true AS is_own FROM staged_stock WHERE hour_key IS NOT NULL
        UNION ALL BY NAME
        SELECT *, false AS is_own FROM stock
    )
),
cases AS (SELECT DISTINCT source AS hour_key, column_name FROM measured WHERE is_own),
running AS (
    SELECT hour_key, column_name,
        count(*) FILTER (is_own) OVER up_to_x AS own, count(*) FILTER (NOT is_own) OVER up_to_x AS past,
        count(*) FILTER (is_own) OVER whole AS n, count(*) FILTER (NOT is_own) OVER whole AS history_n
    FROM cases JOIN measured USING (column_name)
    WHERE isfinite(x) AND source[12:13] = hour_key[12:13]
        AND CASE WHEN is_own THEN source = hour_key ELSE source < hour_key END
    WINDOW whole AS (PARTITION BY hour_key, column_name),
        up_to_x AS (PARTITION BY hour_key, column_name ORDER BY x)
)
SELECT hour_key, column_name, coalesce(max(n), 0) AS n, coalesce(max(history_n), 0) AS history_n,
    max(abs(own / nullif(n, 0) - past / nullif(history_n, 0))) AS distance
FROM cases LEFT JOIN running USING (hour_key, column_name)
GROUP BY hour_key, column_name
