-- uses: fct_user_features, fct_product_features, fct_seller_features, fct_session_features
SELECT model, if(model LIKE 'stg%', 'staging', 'marts') AS layer, n_rows, n_keys, min_time, max_time
FROM (
    SELECT 'stg_orders' AS model, count(*) AS n_rows, count(DISTINCT order_id) AS n_keys,
        min(order_purchase_timestamp) AS min_time, max(order_purchase_timestamp) AS max_time FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*), count(DISTINCT order_id), NULL, NULL FROM shop_order_items
    UNION ALL SELECT 'stg_customers', count(*), count(DISTINCT customer_id), NULL, NULL FROM shop_customers
    UNION ALL SELECT 'stg_reviews', count(*), count(DISTINCT review_id),
        min(review_creation_date), max(review_creation_date) FROM stg_reviews
    UNION ALL SELECT 'stg_sessions', count(*), count(DISTINCT session_id),
        min(session_ts), max(session_ts) FROM stg_sessions
    UNION ALL SELECT 'fct_user_features', count(*), count(DISTINCT customer_id),
        min(event_timestamp), max(event_timestamp) FROM fct_user_features
    UNION ALL SELECT 'fct_product_features', count(*), count(DISTINCT product_id),
        min(event_timestamp), max(event_timestamp) FROM fct_product_features
    UNION ALL SELECT 'fct_seller_features', count(*), count(DISTINCT seller_id),
        min(event_timestamp), max(event_timestamp) FROM fct_seller_features
    UNION ALL SELECT 'fct_session_features', count(*), count(DISTINCT session_id),
        min(event_timestamp), max(event_timestamp) FROM fct_session_features
)
