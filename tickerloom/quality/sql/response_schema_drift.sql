WITH elements AS (SELECT run_id, received_at, unnest(items) AS item FROM {{_responses}}),
members AS (
    SELECT run_id, received_at, item, unnest(json_keys(item)) AS field_name
    FROM elements
    WHERE json_type(item) = 'OBJECT'
)
SELECT field_name,
    CASE json_type(item -> field_name)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS quote_count, count(DISTINCT run_id) AS run_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen,
    list_contains({{_quote_fields}}, field_name) AS known
FROM members
GROUP BY ALL
