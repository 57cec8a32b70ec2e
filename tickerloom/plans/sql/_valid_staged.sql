-- The staged rows that themselves meet the constraints.
SELECT *, TIMESTAMP '2024-03-15' AS insertion_date
FROM staged_stock
WHERE length(hour_key) <= 17 AND NOT {{_refused}}
