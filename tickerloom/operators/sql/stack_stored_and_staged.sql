SELECT *, 'stored' AS origin FROM stock
UNION ALL BY NAME
SELECT *, 'staged' AS origin FROM staged_stock
