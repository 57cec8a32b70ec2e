-- Whether the stock table would refuse a quote, leaving its hour aside.
ticker IS NULL OR coalesce(
    length(ticker) > 10 OR length(currency) > 10 OR length(exchange_short) > 20
    OR length(name) > 100 OR length(exchange_long) > 100 OR length(mic_code) > 100,
    false
)
