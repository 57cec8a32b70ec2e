-- The sorted names of a quote's null and NaN fields.
list_filter([
    CASE WHEN currency IS NULL THEN 'currency' END,
    CASE WHEN day_change IS NULL OR isnan(day_change) THEN 'day_change' END,
    CASE WHEN day_high IS NULL OR isnan(day_high) THEN 'day_high' END,
    CASE WHEN day_low IS NULL OR isnan(day_low) THEN 'day_low' END,
    CASE WHEN day_open IS NULL OR isnan(day_open) THEN 'day_open' END,
    CASE WHEN exchange_long IS NULL THEN 'exchange_long' END,
    CASE WHEN exchange_short IS NULL THEN 'exchange_short' END,
    CASE WHEN is_extended_hours_price IS NULL THEN 'is_extended_hours_price' END,
    CASE WHEN last_trade_time IS NULL THEN 'last_trade_time' END,
    CASE WHEN market_cap IS NULL THEN 'market_cap' END,
    CASE WHEN mic_code IS NULL THEN 'mic_code' END,
    CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN previous_close_price IS NULL OR isnan(previous_close_price)
        THEN 'previous_close_price' END,
    CASE WHEN previous_close_price_time IS NULL THEN 'previous_close_price_time' END,
    CASE WHEN price IS NULL OR isnan(price) THEN 'price' END,
    CASE WHEN ticker IS NULL THEN 'ticker' END,
    CASE WHEN volume IS NULL THEN 'volume' END,
    CASE WHEN week_52_high IS NULL OR isnan(week_52_high) THEN 'week_52_high' END,
    CASE WHEN week_52_low IS NULL OR isnan(week_52_low) THEN 'week_52_low' END
], lambda field: field IS NOT NULL)
