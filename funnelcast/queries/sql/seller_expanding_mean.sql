-- uses: seller_reviews
SELECT seller_id, review_no, event_timestamp,
    count(review_score) OVER so_far AS n_scores, avg(review_score) OVER so_far AS running_mean_score
FROM seller_reviews
WINDOW so_far AS (PARTITION BY seller_id ORDER BY review_no)
