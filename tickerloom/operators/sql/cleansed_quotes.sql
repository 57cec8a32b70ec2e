SELECT * FROM {{_first_quotes}} WHERE len({{_missing_fields}}) = 0
