SELECT * FROM stock
QUALIFY row_number() OVER (
    PARTITION BY ticker, hour_key
    ORDER BY
        insertion_date DESC NULLS LAST,
        last_trade_time DESC NULLS LAST,
        name DESC NULLS LAST,
        exchange_short DESC NULLS LAST,
        exchange_long DESC NULLS LAST,
        mic_code DESC NULLS LAST,
        currency DESC NULLS LAST,
        price DESC NULLS LAST,
        day_high DESC NULLS LAST,
        day_low DESC NULLS LAST,
        day_avg DESC NULLS LAST,
        day_open DESC NULLS LAST,
        week_52_high DESC NULLS LAST,
        week_52_low DESC NULLS LAST,
        market_cap DESC NULLS LAST,
        previous_close_price DESC NULLS LAST,
        previous_close_price_time DESC NULLS LAST,
        day_change DESC NULLS LAST,
        volume DESC NULLS LAST,
        is_extended_hours_price DESC NULLS LAST,
        batch_id DESC NULLS LAST,
        price_percentage DESC NULLS LAST
) = 1
