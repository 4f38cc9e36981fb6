-- uses: answered_calls, decode_events
SELECT call_id, c.session_id, ts, probability, min(event_timestamp) AS purchased_at,
    count(event_timestamp) > 0 AS converted
FROM answered_calls c
LEFT JOIN (FROM decode_events WHERE event_type = 'purchase') e
    ON e.session_id = c.session_id AND event_timestamp BETWEEN ts AND ts + INTERVAL 6 HOURS
WHERE c.session_id IS NOT NULL
GROUP BY ALL
