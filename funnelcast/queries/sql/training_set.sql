-- uses: last_snapshots, user_view, product_view, seller_view
SELECT s.session_id, s.customer_id, s.product_id, s.seller_id, s.session_ts,
    if(session_ts <= u.fresh_until, user_total_orders, NULL) AS user_total_orders,
    if(session_ts <= u.fresh_until, user_avg_order_value, NULL) AS user_avg_order_value,
    if(session_ts <= p.fresh_until, product_conversion_rate_7d, NULL) AS product_conversion_rate_7d,
    if(session_ts <= p.fresh_until, product_view_count_7d, NULL) AS product_view_count_7d,
    if(session_ts <= r.fresh_until, seller_avg_review_score, NULL) AS seller_avg_review_score,
    session_page_views::BIGINT AS session_page_views, session_cart_value, minutes_since_last_event,
    checkout_started::BIGINT AS checkout_started, purchased_within_session
FROM last_snapshots s
ASOF LEFT JOIN user_view u ON s.customer_id = u.customer_id AND s.session_ts >= u.event_timestamp
ASOF LEFT JOIN product_view p ON s.product_id = p.product_id AND s.session_ts >= p.event_timestamp
ASOF LEFT JOIN seller_view r ON s.seller_id = r.seller_id AND s.session_ts >= r.event_timestamp
