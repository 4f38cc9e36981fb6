-- uses: online_lookup
SELECT request_id, session_id, customer_id, product_id, seller_id,
    'override' AS source, 'ok' AS status, 'none' AS error,
    if(isnan(features['user_total_orders']), NULL, features['user_total_orders'])
        AS user_total_orders,
    if(isnan(features['user_avg_order_value']), NULL, features['user_avg_order_value'])
        AS user_avg_order_value,
    if(isnan(features['product_conversion_rate_7d']), NULL, features['product_conversion_rate_7d'])
        AS product_conversion_rate_7d,
    if(isnan(features['product_view_count_7d']), NULL, features['product_view_count_7d'])
        AS product_view_count_7d,
    if(isnan(features['seller_avg_review_score']), NULL, features['seller_avg_review_score'])
        AS seller_avg_review_score,
    if(isnan(features['session_page_views']), NULL, features['session_page_views'])
        AS session_page_views,
    if(isnan(features['session_cart_value']), NULL, features['session_cart_value'])
        AS session_cart_value,
    if(isnan(features['minutes_since_last_event']), NULL, features['minutes_since_last_event'])
        AS minutes_since_last_event,
    if(isnan(features['checkout_started']), NULL, features['checkout_started'])
        AS checkout_started
FROM score_requests
WHERE cardinality(features) > 0
UNION ALL
SELECT r.* EXCLUDE (missing, resolved), 'online', if(resolved, 'ok', 'error'), if(resolved, 'none', 'invalid'),
    l.* EXCLUDE (request_id, session_id, customer_id, product_id, seller_id)
FROM resolve_entities r LEFT JOIN online_lookup l ON l.request_id = r.request_id
WHERE r.request_id IN (SELECT request_id FROM score_requests WHERE coalesce(cardinality(features), 0) = 0)
