WITH usable AS (
    SELECT * FROM {{_session}}
    WHERE isfinite(day_low) AND isfinite(day_high) AND price BETWEEN day_low AND day_high
),
days AS (
    SELECT *, reported_close / stored_close AS ratio,
        coalesce(ratio > 1.4 OR ratio < 0.7, false) AS is_split
    FROM {{_reported_closes}}
),
factors AS (
    SELECT ticker, day_key, close_price, is_split,
        (
            SELECT coalesce(product(ratio), 1) FROM days AS later
            WHERE later.ticker = days.ticker AND later.day_key > days.day_key AND later.is_split
        ) AS factor
    FROM days
)
SELECT *, close_price * factor AS adjusted_close FROM factors
