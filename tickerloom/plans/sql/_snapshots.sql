-- The distinct quotes of each hour's last good run, in the stock table's form.
WITH delivered AS (
    SELECT DISTINCT * EXCLUDE (group_id, status, pos), started_at AS insertion_date
    FROM {{_quotes}} JOIN {{_runs}} USING (run_id)
    WHERE run_id IN (SELECT run_id FROM {{run_verdicts}} WHERE applied)
)
SELECT * FROM {{_converted}}
