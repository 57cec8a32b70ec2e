WITH normalised AS (
    SELECT ord,
        translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS symbol
    FROM watchlist
)
SELECT min(ord) AS ord, symbol, count(*) AS entries, coalesce(requests, 0) AS requests,
    NOT coalesce(requests >= 10 AND unanswered = requests, false) AS worth_asking
FROM normalised LEFT JOIN {{symbol_coverage}} USING (symbol)
WHERE symbol <> ''
GROUP BY ALL
