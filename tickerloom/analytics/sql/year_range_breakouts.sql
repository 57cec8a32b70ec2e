WITH breakouts AS (
    SELECT *, 'high' AS side FROM stock WHERE isfinite(week_52_high) AND price > week_52_high
    UNION ALL
    SELECT *, 'low' FROM stock WHERE isfinite(week_52_low) AND price < week_52_low
)
SELECT ticker, hour_key[:10] AS day_key, side, min(hour_key) AS first_hour_key,
    count(DISTINCT hour_key) AS hour_count,
    CASE side WHEN 'high' THEN max(price) ELSE min(price) END AS extreme_price
FROM breakouts
WHERE isfinite(price) AND price > 0
GROUP BY ticker, day_key, side
