-- uses: funnel_states
SELECT session_id, customer_id, product_id, seller_id, min(event_timestamp) OVER whole AS started_at,
    event_timestamp, n_events, session_page_views, session_cart_value, minutes_since_last_event, checkout_started,
    (bool_or(event_type = 'purchase') OVER whole)::INT AS purchased_within_session
FROM funnel_states
WHERE line_up = 'event_time'
WINDOW whole AS (PARTITION BY session_id)
QUALIFY n_events = count(*) OVER whole
