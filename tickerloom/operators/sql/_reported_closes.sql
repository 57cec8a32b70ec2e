-- Each daily close in a table named "usable", beside its ticker's close on the calendar day before.
WITH closes AS (
    SELECT ticker, day_key, price, previous_close_price,
        dense_rank() OVER (ORDER BY day_key) AS step
    FROM usable
    WHERE isfinite(price) AND price > 0
        AND isfinite(previous_close_price) AND previous_close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, day_key
        ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, price DESC,
            previous_close_price DESC
    ) = 1
)
SELECT later.ticker, later.day_key, earlier.day_key AS previous_day_key, later.price AS close_price,
    later.previous_close_price AS reported_close, earlier.price AS stored_close
FROM closes AS later
LEFT JOIN closes AS earlier ON earlier.ticker = later.ticker AND earlier.step = later.step - 1
