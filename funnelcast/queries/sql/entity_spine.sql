-- uses: last_snapshots
SELECT session_id, customer_id, product_id, seller_id, session_ts AS event_timestamp, purchased_within_session
FROM last_snapshots
