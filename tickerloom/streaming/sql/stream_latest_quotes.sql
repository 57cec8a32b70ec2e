SELECT ticker, arrival_seq, hour_key, last_trade_time, price, volume
FROM {{_trades}}
WHERE last_trade_time <= received_at
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY last_trade_time DESC, arrival_seq DESC) = 1
