-- uses: stream_session_updates
SELECT * EXCLUDE (log_offset) FROM stream_session_updates
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY log_offset DESC) = 1
