-- uses: fct_user_features
SELECT customer_id, event_timestamp, user_total_orders::BIGINT AS user_total_orders, user_avg_order_value,
    event_timestamp + INTERVAL 365 DAYS AS fresh_until
FROM fct_user_features
QUALIFY row_number() OVER (PARTITION BY customer_id, event_timestamp ORDER BY user_total_orders) = 1
