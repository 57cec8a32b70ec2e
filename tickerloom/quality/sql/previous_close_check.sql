WITH usable AS {{_session}}
SELECT * EXCLUDE (close_price), stored_close / reported_close AS ratio
FROM {{_reported_closes}}
WHERE ratio > 1.01 OR ratio < 0.99
