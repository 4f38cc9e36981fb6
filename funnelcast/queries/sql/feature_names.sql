SELECT unnest([
    'user_total_orders',
    'user_avg_order_value',
    'product_conversion_rate_7d',
    'product_view_count_7d',
    'seller_avg_review_score',
    'session_page_views',
    'session_cart_value',
    'minutes_since_last_event',
    'checkout_started'
]) AS feature
