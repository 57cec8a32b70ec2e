WITH daily AS (
    SELECT ticker, hour_key[:10] AS day_key, price / previous_close_price AS ratio
    FROM stock
    WHERE 0 < day_low AND day_low <= price AND price <= day_high AND isfinite(day_high)
        AND previous_close_price > 0 AND isfinite(previous_close_price)
        AND strftime(last_trade_time, '%Y_%m_%d') = hour_key[:10]
        AND is_extended_hours_price IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY ticker, hour_key[:10]
        ORDER BY hour_key DESC, last_trade_time DESC, price DESC, previous_close_price DESC
    ) = 1
),
levels AS (
    SELECT ticker, day_key, product(ratio) OVER (PARTITION BY ticker ORDER BY day_key) AS level
    FROM daily
),
banded AS (
    SELECT *, count(*) OVER band AS known, avg(level) OVER band AS mean,
        stddev_samp(level) OVER band AS deviation,
        lead(day_key) OVER by_day AS trade_day, lead(level) OVER by_day AS trade_level,
        arg_max(level, day_key) OVER (PARTITION BY ticker) AS last_level
    FROM levels
    WINDOW by_day AS (PARTITION BY ticker ORDER BY day_key),
        band AS (PARTITION BY ticker ORDER BY day_key ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
turns AS (
    SELECT *, level < mean AS buys
    FROM banded
    WHERE known = 20 AND abs(level - mean) - 2 * deviation > mean / 1e9
    QUALIFY buys <> lag(buys, 1, false) OVER (PARTITION BY ticker ORDER BY day_key)
)
SELECT ticker, trade_day AS buy_day, lead(trade_day) OVER by_day AS sell_day,
    coalesce(lead(trade_level) OVER by_day, last_level) / trade_level AS growth
FROM turns
WINDOW by_day AS (PARTITION BY ticker ORDER BY day_key)
QUALIFY buys AND trade_day IS NOT NULL
