SELECT hour_key, batch_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    count(DISTINCT ticker) AS tickers,
    min(insertion_date) AS first_insert, max(insertion_date) AS last_insert,
    (SELECT count(DISTINCT batch_id) FROM stock WHERE hour_key = loaded.hour_key)
        AS batches_in_hour,
    (SELECT nullif(count(DISTINCT hour_key), 0) FROM stock WHERE batch_id = loaded.batch_id)
        AS hours_of_batch,
    coalesce(strftime(max(insertion_date), '%Y_%m_%d_%H_00') > hour_key, false) AS late
FROM (SELECT *, count(*) AS copies FROM stock GROUP BY ALL) AS loaded
GROUP BY hour_key, batch_id
