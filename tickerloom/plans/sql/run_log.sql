SELECT run_id, hour_key, batch_id, verdict, responses, bad_status, unreadable, quote_count, applied,
    coalesce(hour_key[:10], 'undated') AS day_key
FROM {{run_verdicts}}
