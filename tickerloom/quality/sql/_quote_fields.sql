['ticker', 'name', 'exchange_short', 'exchange_long', 'mic_code', 'currency', 'price',
 'day_high', 'day_low', 'day_open', 'week_52_high', 'week_52_low', 'market_cap',
 'previous_close_price', 'previous_close_price_time', 'day_change', 'volume',
 'is_extended_hours_price', 'last_trade_time']
