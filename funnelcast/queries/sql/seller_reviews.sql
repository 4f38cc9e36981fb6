-- uses: stg_reviews
SELECT seller_id,
    row_number() OVER (
        PARTITION BY seller_id ORDER BY review_creation_date, review_id, order_id, review_score NULLS LAST
    ) AS review_no,
    review_creation_date AS event_timestamp, review_id, order_id, review_score
FROM stg_reviews
JOIN (SELECT DISTINCT order_id, seller_id FROM shop_order_items WHERE seller_id IS NOT NULL) USING (order_id)
