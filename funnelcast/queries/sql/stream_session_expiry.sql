-- uses: funnel_states
SELECT run AS first_offset, session_id, customer_id, product_id, seller_id, n_events, event_timestamp,
    session_page_views, session_cart_value, minutes_since_last_event, checkout_started
FROM funnel_states
WHERE line_up = 'runs'
QUALIFY n_events = count(*) OVER (PARTITION BY run)
