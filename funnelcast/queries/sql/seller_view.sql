-- uses: fct_seller_features
SELECT seller_id, event_timestamp, seller_avg_review_score, event_timestamp + INTERVAL 365 DAYS AS fresh_until
FROM fct_seller_features
QUALIFY row_number() OVER (PARTITION BY seller_id, event_timestamp ORDER BY review_no) = 1
