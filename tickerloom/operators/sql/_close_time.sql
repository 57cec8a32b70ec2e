CASE WHEN regexp_full_match(
        previous_close_price_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
    THEN TRY_CAST(previous_close_price_time AS TIMESTAMP)
END
