SELECT * FROM stock UNION ALL BY NAME SELECT * FROM {{_valid_staged}}
