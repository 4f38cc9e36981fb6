-- uses: user_view, product_view, seller_view, session_view
SELECT feature_view, entity_key, event_timestamp, customer_id, product_id, seller_id,
    * EXCLUDE (feature_view, entity_key, event_timestamp, customer_id, product_id, seller_id)
FROM (
    SELECT 'user_features' AS feature_view, * RENAME (customer_id AS entity_key) FROM user_view
    UNION ALL BY NAME
    SELECT 'product_features' AS feature_view, * RENAME (product_id AS entity_key) FROM product_view
    UNION ALL BY NAME
    SELECT 'seller_features' AS feature_view, * RENAME (seller_id AS entity_key) FROM seller_view
    UNION ALL BY NAME
    SELECT 'session_features' AS feature_view, * RENAME (session_id AS entity_key) FROM session_view
)
