-- The rows of a table named "delivered" in the stock table's form.
SELECT ticker, hour_key, name, exchange_short, exchange_long, mic_code, currency, price, day_high,
    day_low, (day_high + day_low) / 2 AS day_avg, day_open, week_52_high, week_52_low,
    {{_market_cap}} AS market_cap, previous_close_price,
    {{_close_time}} AS previous_close_price_time, day_change, volume, is_extended_hours_price,
    {{_trade_time}} AS last_trade_time, insertion_date, batch_id, price * 100 AS price_percentage
FROM delivered
