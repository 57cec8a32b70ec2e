-- The staged rows of the hours in which no row breaks a constraint.
SELECT *, TIMESTAMP '2024-03-15' AS insertion_date
FROM staged_stock
WHERE length(hour_key) <= 17
QUALIFY NOT bool_or({{_refused}}) OVER (PARTITION BY hour_key)
