SELECT place // 3 AS group_id,
    string_agg(symbol, ',' ORDER BY place) AS symbols,
    count(*)::INTEGER AS symbol_count
FROM (SELECT symbol, row_number() OVER (ORDER BY ord) - 1 AS place FROM watchlist)
GROUP BY ALL
