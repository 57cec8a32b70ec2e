WITH listed AS (
    SELECT min(ord) AS ord,
        translate(trim(watchlist.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS symbol
    FROM watchlist
    GROUP BY 2
), served AS (
    SELECT max(received_at) AS last_asked_at,
        translate(trim(typed, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol
    FROM (SELECT received_at, unnest(string_split(symbols, ',')) AS typed FROM api_responses WHERE status = 200)
    GROUP BY 2
), queue AS (
    SELECT *, row_number() OVER (ORDER BY last_asked_at NULLS FIRST, ord) - 1 AS place
    FROM listed LEFT JOIN served USING (symbol)
    WHERE symbol <> ''
)
SELECT ord, symbol, last_asked_at, place // 3 // 20 AS turn, place // 3 % 20 AS group_id
FROM queue
