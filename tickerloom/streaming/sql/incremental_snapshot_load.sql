SELECT * FROM {{_snapshots}}
