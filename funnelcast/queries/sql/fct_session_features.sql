-- uses: stg_sessions
SELECT session_id, customer_id, product_id, seller_id, session_ts AS event_timestamp,
    session_page_views, session_cart_value, minutes_since_last_event, checkout_started
FROM stg_sessions
