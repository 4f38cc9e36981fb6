-- uses: purchased_orders
SELECT customer_unique_id AS customer_id, order_purchase_timestamp AS event_timestamp,
    (count(*) OVER earlier)::INT AS user_total_orders, avg(order_value) OVER earlier AS user_avg_order_value
FROM purchased_orders
JOIN shop_customers USING (customer_id)
JOIN (SELECT order_id, sum(if(isnan(price), NULL, price)) AS order_value FROM shop_order_items GROUP BY 1) USING (order_id)
WHERE customer_unique_id IS NOT NULL
WINDOW earlier AS (
    PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
