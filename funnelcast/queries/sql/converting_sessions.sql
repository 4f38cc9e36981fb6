-- uses: order_grain
SELECT 's-buy-' || order_id AS session_id, order_id, customer_unique_id AS customer_id, product_id, seller_id,
    order_purchase_timestamp AS session_ts, user_total_orders, user_avg_order_value, seller_avg_review_score,
    1 AS purchased_within_session
FROM order_grain
