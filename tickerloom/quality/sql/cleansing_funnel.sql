SELECT hour_key, count(*) AS received,
    (SELECT count(*) FROM {{distinct_quotes}} AS q WHERE q.hour_key = raw.hour_key)
        AS distinct_quotes,
    (SELECT count(*) FROM {{_first_quotes}} AS q WHERE q.hour_key = raw.hour_key) AS first_quotes,
    (SELECT count(*) FROM {{rejected_quotes}} AS q WHERE q.hour_key = raw.hour_key) AS rejected,
    (SELECT count(*) FROM {{cleansed_quotes}} AS q WHERE q.hour_key = raw.hour_key) AS kept,
    (
        SELECT count(*) FROM {{rejected_quotes}} AS q
        WHERE q.hour_key = raw.hour_key AND complete_later
    ) AS lost_tickers
FROM raw_quotes AS raw
GROUP BY hour_key
