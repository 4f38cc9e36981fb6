SELECT reply_id, replied_at AT TIME ZONE 'UTC' AS replied_at,
    if(error_type IS NULL AND error_message IS NULL, 'ok', 'error') AS status,
    CASE
        WHEN status = 'ok' THEN 'none'
        WHEN regexp_matches(lower(error_message), 'connection refused|connecting to|error 61') THEN 'store'
        WHEN error_type = 'FileNotFoundError' THEN 'not_found'
        WHEN error_type = 'ValueError' THEN 'invalid'
        WHEN error_type = 'RuntimeError' THEN 'store'
        ELSE 'other'
    END AS error
FROM store_replies
