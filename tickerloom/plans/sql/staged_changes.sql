WITH incoming AS (
    SELECT * EXCLUDE (insertion_date, batch_id)
    FROM (FROM stock WHERE false UNION ALL BY NAME FROM {{_accepted}})
), held AS (
    SELECT * EXCLUDE (insertion_date, batch_id) FROM stock SEMI JOIN incoming USING (ticker, hour_key)
), moved AS (
    (FROM incoming EXCEPT ALL FROM held) UNION ALL (FROM held EXCEPT ALL FROM incoming)
), spreads AS (
    -- Wrapped in a list, null counts as a value.
    SELECT ticker, hour_key, count(DISTINCT [COLUMNS(* EXCLUDE (ticker, hour_key))])
    FROM moved
    GROUP BY ticker, hour_key
), updates AS (
    SELECT ticker, hour_key,
        coalesce(string_agg(field, ',' ORDER BY field) FILTER (spread > 1), '') AS changed_fields
    FROM (UNPIVOT spreads ON COLUMNS(* EXCLUDE (ticker, hour_key)) INTO NAME field VALUE spread)
    GROUP BY ALL
)
SELECT ticker, hour_key,
    CASE WHEN stored_rows IS NULL THEN 'insert' WHEN changed_fields IS NULL THEN 'none' ELSE 'update' END
        AS change,
    coalesce(stored_rows, 0) AS stored_rows, new_rows,
    CASE WHEN stored_rows IS NOT NULL THEN changed_fields END AS changed_fields
FROM (SELECT ticker, hour_key, count(*) AS new_rows FROM incoming GROUP BY ALL)
LEFT JOIN (SELECT ticker, hour_key, count(*) AS stored_rows FROM held GROUP BY ALL) USING (ticker, hour_key)
LEFT JOIN updates USING (ticker, hour_key)
