WITH loaded AS {{snapshot_load}}
SELECT * FROM (WITH stock AS (SELECT * FROM loaded) SELECT * FROM {{snapshot_returns}})
