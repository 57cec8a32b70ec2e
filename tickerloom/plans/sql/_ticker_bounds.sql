-- Where the stored tickers' ranges start, for as many ranges as the table "wanted" says.
WITH sizes AS (
    SELECT ticker, count(*) * ranges > sum(count(*)) OVER () AS is_hot,
        row_number() OVER (ORDER BY ticker) - 1 AS place,
        ceil(count(*) OVER () / ranges)::BIGINT AS stride
    FROM stock, wanted
    GROUP BY ticker, ranges
)
SELECT ticker AS bound FROM sizes WHERE is_hot OR place > 0 AND place % stride = 0
UNION
SELECT ticker || chr(0) FROM sizes WHERE is_hot
