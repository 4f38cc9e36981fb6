-- uses: session_view, stream_session_features
SELECT *
FROM (
    SELECT *, 'live' AS origin FROM stream_session_features
    UNION ALL BY NAME
    SELECT * EXCLUDE (fresh_until), 'batch' AS origin FROM session_view
)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY origin = 'batch', event_timestamp DESC) = 1
