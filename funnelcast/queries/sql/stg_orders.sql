SELECT order_id, customer_id, order_status, parsed AS order_purchase_timestamp
FROM (SELECT *, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS parsed FROM shop_orders) o
WHERE strftime(parsed, '%Y-%m-%d %H:%M:%S') = o.order_purchase_timestamp AND year(parsed) > 0
