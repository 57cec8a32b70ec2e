SELECT run_id, started_at,
    strftime(started_at, '%Y_%m_%d_%H_00') AS started_hour,
    CASE
        WHEN process_date IS NULL THEN started_hour
        WHEN regexp_full_match(process_date, '\d{4}-\d{1,2}-\d{1,2}')
            THEN strftime(TRY_CAST(process_date AS DATE), '%Y_%m_%d_00_00')
    END AS hour_key,
    list_reduce(
        [('0x' || digit)::BIGINT FOR digit IN string_split(sha1(token), '')],
        lambda so_far, digit: (so_far * 16 + digit) % 2147483647
    ) AS batch_id
FROM load_runs
