SELECT ticker, count(*) AS estimated_count, (SELECT count(ticker) FROM raw_quotes) AS total_quotes
FROM raw_quotes
WHERE ticker IS NOT NULL
GROUP BY ticker
HAVING count(*) * 100 >= (SELECT count(ticker) FROM raw_quotes)
