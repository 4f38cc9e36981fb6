WITH texts AS (
    SELECT reply_id, replied_at AT TIME ZONE 'UTC' AS replied_at,
        trim(COLUMNS(* EXCLUDE (reply_id, replied_at, error_type, error_message))[1], ' ') AS "\0"
    FROM store_replies
    WHERE error_type IS NULL AND error_message IS NULL
)
SELECT reply_id, replied_at,
    nullif(nullif(try_cast(
        regexp_extract(COLUMNS(* EXCLUDE (reply_id, replied_at)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
        AS DOUBLE
    ), 'Infinity'), '-Infinity') AS "\0"
FROM texts
