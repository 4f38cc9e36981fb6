-- uses: order_grain
SELECT * REPLACE (
    (count(customer_unique_id) OVER earlier)::INT AS user_total_orders,
    if(customer_unique_id IS NULL, NULL, avg(order_value) OVER earlier) AS user_avg_order_value
)
FROM (FROM order_grain ORDER BY order_purchase_timestamp DESC, order_id DESC LIMIT 2000)
WINDOW earlier AS (
    PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
