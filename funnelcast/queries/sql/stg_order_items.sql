SELECT order_id, order_item_id, product_id, seller_id, if(isnan(price), NULL, price) AS price FROM shop_order_items
