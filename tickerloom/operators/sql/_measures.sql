['price', 'day_high', 'day_low', 'day_avg', 'day_open', 'week_52_high', 'week_52_low',
 'market_cap', 'previous_close_price', 'day_change', 'volume', 'price_percentage']
