SELECT * FROM stock WHERE hour_key NOT IN (SELECT hour_key FROM {{run_verdicts}} WHERE applied)
UNION ALL
SELECT * FROM {{_snapshots}}
