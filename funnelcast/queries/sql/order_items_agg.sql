SELECT order_id, coalesce(sum(if(isnan(price), NULL, price)), 0) AS order_value,
    first(product_id ORDER BY order_item_id, product_id) FILTER (product_id IS NOT NULL) AS product_id,
    first(seller_id ORDER BY order_item_id, seller_id) FILTER (seller_id IS NOT NULL) AS seller_id
FROM shop_order_items
GROUP BY order_id
