SELECT ticker, day_key, day_change
FROM {{_session}}
WHERE isfinite(day_change)
QUALIFY row_number() OVER (
    PARTITION BY ticker, day_key
    ORDER BY hour_key DESC, last_trade_time DESC NULLS LAST, day_change DESC
) = 1
