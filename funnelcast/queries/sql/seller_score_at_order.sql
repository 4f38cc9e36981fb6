-- uses: stg_orders, seller_reviews
SELECT o.order_id, i.seller_id, order_purchase_timestamp,
    count(review_score) AS n_scores, avg(review_score) AS seller_avg_review_score
FROM stg_orders o
JOIN (SELECT DISTINCT order_id, seller_id FROM shop_order_items WHERE seller_id IS NOT NULL) i USING (order_id)
LEFT JOIN seller_reviews r ON r.seller_id = i.seller_id AND r.event_timestamp < order_purchase_timestamp
GROUP BY ALL
