-- uses: decode_events
SELECT row_number() OVER arrival AS pushed, log_offset, (sum(opens::INT) OVER arrival)::BIGINT AS active_sessions
FROM (SELECT log_offset, log_offset = min(log_offset) OVER (PARTITION BY session_id) AS opens FROM decode_events)
WINDOW arrival AS (ORDER BY log_offset)
QUALIFY pushed % 50 = 0 OR pushed = count(*) OVER ()
