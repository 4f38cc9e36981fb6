-- uses: last_snapshots, seller_reviews
WITH in_file AS (
    SELECT session_id, s.seller_id, session_ts, max(event_timestamp) AS last_review,
        avg(review_score) FILTER (event_timestamp < session_ts) AS file_score
    FROM last_snapshots s
    LEFT JOIN seller_reviews r ON r.seller_id = s.seller_id AND event_timestamp <= session_ts
    WHERE s.seller_id IS NOT NULL
    GROUP BY ALL
), scores AS (
    SELECT session_id, s.seller_id, session_ts, file_score,
        avg(review_score) FILTER (last_review >= session_ts - INTERVAL 365 DAYS) AS warehouse_score
    FROM in_file s
    LEFT JOIN seller_reviews r ON r.seller_id = s.seller_id AND event_timestamp < last_review
    GROUP BY ALL
)
SELECT *,
    (file_score IS NULL) <> (warehouse_score IS NULL) OR (abs(file_score - warehouse_score) > 1e-9) IS TRUE
        AS differs
FROM scores
