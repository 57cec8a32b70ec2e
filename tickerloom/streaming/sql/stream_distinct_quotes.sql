SELECT * FROM {{distinct_quotes}}
