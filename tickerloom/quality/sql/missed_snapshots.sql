WITH kept AS (
    SELECT hour_key, try_strptime(hour_key, '%Y_%m_%d_%H_00') AS start,
        count(DISTINCT ticker) AS tickers
    FROM stock
    GROUP BY hour_key
),
planned AS (
    SELECT strftime(start, '%Y_%m_%d_%H_00') AS hour_key
    FROM (
        SELECT unnest(generate_series(
            min(start), greatest(max(start), (SELECT max(started_at) FROM load_runs)), INTERVAL 1 HOUR
        )) AS start
        FROM kept
    )
    WHERE hour(start) IN (10, 12, 14, 16, 18) AND isodow(start) <= 5
),
compared AS (
    SELECT hour_key, tickers,
        median(tickers::DOUBLE) OVER (ORDER BY hour_key ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING)
            AS usual_tickers
    FROM planned LEFT JOIN kept USING (hour_key)
)
SELECT hour_key, CASE WHEN tickers IS NULL THEN 'missing' ELSE 'short' END AS problem,
    coalesce(tickers, 0) AS tickers, usual_tickers
FROM compared
WHERE compared.tickers IS NULL OR compared.tickers < 0.8::DOUBLE * usual_tickers
