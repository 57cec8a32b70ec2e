CASE WHEN price > 50 AND NOT isnan(price) THEN 'sell' WHEN price < 1 THEN 'buy' END
