SELECT DISTINCT landed.*,
    CASE WHEN landed.status = 200 THEN 'unreadable' ELSE 'bad_status' END AS fault
FROM api_responses AS landed JOIN {{_responses}} USING (run_id, group_id)
WHERE landed.status IS DISTINCT FROM 200 OR NOT readable
