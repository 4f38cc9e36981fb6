-- uses: purchased_orders, order_items_agg, seller_score_at_order
SELECT order_id, shopper AS customer_unique_id, o.order_purchase_timestamp, order_value, product_id, seller_id,
    (count(shopper) OVER earlier)::INT AS user_total_orders,
    if(shopper IS NULL, NULL, avg(order_value) OVER earlier) AS user_avg_order_value,
    seller_avg_review_score
FROM (
    SELECT order_id, order_purchase_timestamp, coalesce(customer_unique_id, customer_id) AS shopper
    FROM purchased_orders LEFT JOIN shop_customers USING (customer_id)
) o
JOIN order_items_agg USING (order_id)
LEFT JOIN seller_score_at_order USING (order_id, seller_id)
WINDOW earlier AS (
    PARTITION BY shopper ORDER BY o.order_purchase_timestamp, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
