WITH RECURSIVE listings AS (SELECT DISTINCT ticker, nullif(trim(name, ' '), '') AS name FROM stock),
reached (ticker, other) AS (
    SELECT ticker, ticker FROM listings
    UNION
    SELECT reached.ticker, there.ticker
    FROM reached
    JOIN listings AS here ON here.ticker = reached.other
    JOIN listings AS there ON there.name = here.name
)
SELECT reached.ticker, min(other) AS issuer, count(DISTINCT other) AS tickers,
    count(DISTINCT name) AS names
FROM reached JOIN listings ON listings.ticker = other
GROUP BY ALL
