-- Each response once, with the elements of its data array and whether its body is readable.
WITH landed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM api_responses
),
listed AS (
    SELECT *,
        CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN document -> '$.data[*]' END AS items
    FROM landed
)
SELECT run_id, group_id, symbols, status, received_at, items,
    items IS NOT NULL AND len(list_filter(items, lambda item:
        json_type(item) IS DISTINCT FROM 'OBJECT'
        OR len(list_filter(
            ['price', 'day_high', 'day_low', 'day_open', 'week_52_high', 'week_52_low',
             'previous_close_price', 'day_change'],
            lambda field: json_type(item -> field) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        )) > 0
        OR json_type(item -> 'volume') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR (item ->> 'volume') IS NOT NULL AND TRY_CAST(item ->> 'volume' AS BIGINT) IS NULL
        OR json_type(item -> 'is_extended_hours_price') NOT IN ('NULL', 'BOOLEAN')
    )) = 0 AS readable
FROM listed
