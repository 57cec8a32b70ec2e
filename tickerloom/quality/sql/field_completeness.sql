WITH fields AS (
    SELECT hour_key, {{_missing_fields}} AS gaps, to_json(raw_quotes) AS quote,
        unnest({{_quote_fields}}) AS field_name
    FROM raw_quotes
)
SELECT hour_key, field_name, count(*) AS quote_count,
    count(*) FILTER (list_contains(gaps, field_name)) AS missing,
    count(*) FILTER (regexp_full_match(quote ->> field_name, ' *')) AS blank,
    count(*) FILTER (gaps = [field_name]) AS sole_cause,
    missing = quote_count AS always_missing
FROM fields
GROUP BY hour_key, field_name
