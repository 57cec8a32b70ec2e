WITH spans AS (
    SELECT ticker, min(hour_key) AS since, max(hour_key) AS until FROM stock GROUP BY ALL
),
expected AS (
    SELECT ticker, hour_key, step FROM spans JOIN {{_hours}} ON hour_key BETWEEN since AND until
),
absent AS (
    SELECT ticker, hour_key, step - row_number() OVER (PARTITION BY ticker ORDER BY step) AS gap
    FROM expected ANTI JOIN stock USING (ticker, hour_key)
)
SELECT ticker, min(hour_key) AS first_missing, max(hour_key) AS last_missing,
    count(*) AS missing_hours
FROM absent
GROUP BY ticker, gap
