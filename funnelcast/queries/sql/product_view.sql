-- uses: fct_product_features
SELECT product_id, event_timestamp, product_conversion_rate_7d,
    product_view_count_7d::BIGINT AS product_view_count_7d, event_timestamp + INTERVAL 7 DAYS AS fresh_until
FROM fct_product_features
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, event_timestamp ORDER BY session_id) = 1
