WITH typed AS (
    SELECT run_id, group_id, received_at, unnest(string_split(symbols, ',')) AS text, true AS asked
    FROM {{_responses}}
    WHERE status = 200 AND readable
    UNION ALL
    SELECT run_id, group_id, NULL, ticker, false FROM {{unnest_quotes}}
),
requested AS (
    SELECT run_id, group_id,
        translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS symbol,
        max(received_at) AS received_at, bool_or(NOT asked) AS answered
    FROM typed
    GROUP BY ALL
    HAVING bool_or(asked)
)
SELECT symbol, count(*) AS requests, count(*) FILTER (NOT answered) AS unanswered,
    max(received_at) FILTER (answered) AS last_answered_at
FROM requested
WHERE symbol <> ''
GROUP BY symbol
