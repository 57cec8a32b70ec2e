WITH changed AS (SELECT ticker, hour_key FROM {{staged_changes}} WHERE change <> 'none')
SELECT stock.*, CASE WHEN changed.ticker IS NOT NULL THEN TIMESTAMP '2024-03-15' END AS superseded_at
FROM stock LEFT JOIN changed USING (ticker, hour_key)
UNION ALL BY NAME
SELECT * FROM {{_accepted}} SEMI JOIN changed USING (ticker, hour_key)
