SELECT table_name, column_name, bad_text, count(*) AS n_rows
FROM (
    SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name,
        order_purchase_timestamp AS bad_text
    FROM shop_orders
    UNION ALL
    SELECT 'shop_reviews', 'review_creation_date', review_creation_date FROM shop_reviews
)
WHERE bad_text <> '' AND (
    bad_text LIKE '0000%'
    OR bad_text IS DISTINCT FROM strftime(try_strptime(bad_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
)
GROUP BY ALL
