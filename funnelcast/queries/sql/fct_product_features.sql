-- uses: last_snapshots
SELECT s.session_id, s.product_id, s.session_ts AS event_timestamp,
    count(e.session_id)::INT AS product_view_count_7d,
    avg(e.purchased_within_session) AS product_conversion_rate_7d
FROM last_snapshots s
LEFT JOIN last_snapshots e
    ON e.product_id = s.product_id
    AND e.session_ts BETWEEN s.session_ts - INTERVAL 168 HOURS AND s.session_ts
    AND (e.session_ts, e.session_id) < (s.session_ts, s.session_id)
GROUP BY ALL
