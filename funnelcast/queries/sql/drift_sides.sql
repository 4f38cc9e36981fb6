-- uses: time_split, training_set, reply_feature_frame
-- The rows of both sides of every drift comparison.
WITH against_baseline AS (
    SELECT 'warehouse' AS comparison, * FROM training_set
    UNION ALL BY NAME SELECT 'replies' AS comparison, * FROM reply_feature_frame
    UNION ALL BY NAME
    SELECT strftime(session_ts AT TIME ZONE 'UTC', '%Y-%m-01') AS comparison, * EXCLUDE (session_ts)
    FROM feature_rows
)
SELECT comparison, is_current,
    user_total_orders,
    user_avg_order_value,
    product_conversion_rate_7d,
    product_view_count_7d,
    seller_avg_review_score,
    session_page_views,
    session_cart_value,
    minutes_since_last_event,
    checkout_started
FROM (
    SELECT *, true AS is_current FROM against_baseline
    UNION ALL BY NAME
    SELECT *, false AS is_current FROM (SELECT DISTINCT comparison FROM against_baseline), drift_baseline
    UNION ALL BY NAME
    SELECT f.* EXCLUDE (session_ts), 'time_split' AS comparison, split = 'test' AS is_current
    FROM feature_rows f JOIN time_split USING (session_id)
)
