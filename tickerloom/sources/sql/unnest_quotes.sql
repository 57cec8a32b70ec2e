SELECT * EXCLUDE (status) FROM {{_quotes}} WHERE status = 200
