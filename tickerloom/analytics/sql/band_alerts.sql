WITH banded AS (
    SELECT *, median(close_price) OVER earlier AS centre,
        3 * 1.4826::DOUBLE * mad(close_price) OVER earlier AS reach
    FROM {{_daily_closes}}
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY day_key ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 20
)
SELECT ticker, day_key, CASE WHEN close_price > centre THEN 'sell' ELSE 'buy' END AS side,
    close_price, centre - reach AS floor, centre + reach AS ceiling
FROM banded
WHERE close_price NOT BETWEEN centre - reach AND centre + reach
