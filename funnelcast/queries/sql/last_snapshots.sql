-- uses: stg_sessions
SELECT * FROM stg_sessions
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY session_ts DESC) = 1
