-- uses: purchased_orders
SELECT order_id, customer_id, order_status,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM stg_orders) THEN 'no_time'
        WHEN order_id NOT IN (SELECT order_id FROM purchased_orders) THEN 'not_purchased'
        WHEN order_id NOT IN (SELECT order_id FROM shop_order_items) THEN 'no_items'
        WHEN NOT EXISTS (
            FROM shop_customers c WHERE c.customer_id = o.customer_id AND c.customer_unique_id IS NOT NULL
        ) THEN 'no_shopper'
    END AS reason
FROM shop_orders o
WHERE reason IS NOT NULL
