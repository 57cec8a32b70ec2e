WITH wanted AS (SELECT 4 AS ranges)
SELECT *, (SELECT count(*) FROM {{_ticker_bounds}} WHERE bound <= upserted.ticker)::INTEGER AS key_range
FROM {{table_upsert}} AS upserted
