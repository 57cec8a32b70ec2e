SELECT *, hour_key[:10] AS day_key FROM stock WHERE is_extended_hours_price IS NOT TRUE
