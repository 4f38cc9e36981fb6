-- uses: stg_orders
SELECT * FROM stg_orders WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved')
