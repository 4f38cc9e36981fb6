-- uses: request_matches
SELECT request_id, requested_at,
    max(event_timestamp) FILTER (fresh AND feature_view = 'user_features') AS user_row_time,
    max(event_timestamp) FILTER (fresh AND feature_view = 'product_features') AS product_row_time,
    max(event_timestamp) FILTER (fresh AND feature_view = 'seller_features') AS seller_row_time,
    max(event_timestamp) FILTER (fresh AND feature_view = 'session_features') AS session_row_time,
    max(user_total_orders) FILTER (fresh) AS user_total_orders,
    max(user_avg_order_value) FILTER (fresh) AS user_avg_order_value,
    max(product_conversion_rate_7d) FILTER (fresh) AS product_conversion_rate_7d,
    max(product_view_count_7d) FILTER (fresh) AS product_view_count_7d,
    max(seller_avg_review_score) FILTER (fresh) AS seller_avg_review_score,
    max(session_page_views) FILTER (fresh) AS session_page_views,
    max(session_cart_value) FILTER (fresh) AS session_cart_value,
    max(minutes_since_last_event) FILTER (fresh) AS minutes_since_last_event,
    max(checkout_started) FILTER (fresh) AS checkout_started
FROM request_matches
GROUP BY ALL
