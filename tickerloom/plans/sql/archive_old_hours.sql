SELECT *, CASE WHEN hour_key < '2024_03_09' THEN 'archive' ELSE 'live' END AS tier
FROM (
    SELECT * FROM stock ANTI JOIN {{_valid_staged}} USING (hour_key)
    UNION ALL BY NAME
    SELECT * FROM {{_valid_staged}}
)
