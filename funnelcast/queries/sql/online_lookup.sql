-- uses: resolve_entities, materialize_online_store
SELECT r.* EXCLUDE (missing, resolved),
    u.user_total_orders::DOUBLE AS user_total_orders, u.user_avg_order_value,
    p.product_conversion_rate_7d, p.product_view_count_7d::DOUBLE AS product_view_count_7d,
    v.seller_avg_review_score, s.session_page_views::DOUBLE AS session_page_views, s.session_cart_value,
    s.minutes_since_last_event, s.checkout_started::DOUBLE AS checkout_started
FROM resolve_entities r
LEFT JOIN materialize_online_store u ON u.feature_view = 'user_features' AND u.entity_key = r.customer_id
LEFT JOIN materialize_online_store p ON p.feature_view = 'product_features' AND p.entity_key = r.product_id
LEFT JOIN materialize_online_store v ON v.feature_view = 'seller_features' AND v.entity_key = r.seller_id
LEFT JOIN online_session_merge s ON s.session_id = r.session_id
WHERE resolved
