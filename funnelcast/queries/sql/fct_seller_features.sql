-- uses: seller_reviews
SELECT seller_id, review_no, event_timestamp,
    avg(review_score) OVER (
        PARTITION BY seller_id ORDER BY review_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seller_avg_review_score
FROM seller_reviews
