list_transform(
    [price, day_high, day_low, day_avg, day_open, week_52_high, week_52_low, market_cap::DOUBLE,
     previous_close_price, day_change, volume::DOUBLE, price_percentage],
    lambda x: CASE WHEN isfinite(x) THEN x END
)
