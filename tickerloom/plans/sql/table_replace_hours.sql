SELECT * FROM stock ANTI JOIN {{_accepted}} USING (hour_key)
UNION ALL BY NAME
SELECT * FROM {{_accepted}}
