SELECT customer_id, customer_unique_id FROM shop_customers
