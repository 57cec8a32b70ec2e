WITH delivered AS (
    SELECT *, NULL AS insertion_date, NULL AS batch_id FROM {{cleansed_quotes}}
),
measured AS (
    SELECT hour_key, unnest({{_measures}}) AS column_name, unnest({{_measure_values}}) AS x
    FROM {{_converted}}
)
SELECT hour_key, column_name,
    count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max
FROM measured
GROUP BY ALL
