WITH changes AS (
    SELECT ticker, day_change AS own, avg(day_change) OVER (PARTITION BY day_key) AS market
    FROM {{_daily_changes}}
)
SELECT ticker, count(*) AS day_count,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
        AS correlation
FROM changes
GROUP BY ticker
HAVING count(*) >= 10
