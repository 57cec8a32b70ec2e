SELECT * FROM stock ANTI JOIN {{_accepted}} USING (ticker, hour_key)
UNION ALL BY NAME
SELECT * FROM {{_accepted}}
