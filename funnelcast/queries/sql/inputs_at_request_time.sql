-- uses: stream_session_updates, score_inputs
-- Each request's model input from the session state pushed by its own time, on a store filled before the sale.
WITH pushes AS (
    SELECT u.*, max(received_at) OVER (ORDER BY log_offset) AS pushed_at
    FROM stream_session_updates u JOIN decode_events USING (log_offset)
), last_pushes AS (
    FROM pushes QUALIFY log_offset = max(log_offset) OVER (PARTITION BY session_id, pushed_at)
), stored AS (
    FROM view_rows
    WHERE TIMESTAMP '2024-12-29' BETWEEN event_timestamp AND fresh_until
    QUALIFY row_number() OVER (PARTITION BY feature_view, entity_key ORDER BY event_timestamp DESC) = 1
), session_rows AS (
    FROM last_pushes
    UNION ALL BY NAME
    SELECT entity_key AS session_id, customer_id, product_id, seller_id, session_page_views, session_cart_value,
        minutes_since_last_event, checkout_started, TIMESTAMP '0001-01-01' AS pushed_at
    FROM stored
    WHERE feature_view = 'session_features'
), completed AS (
    SELECT request_id, r.session_id,
        coalesce(nullif(r.customer_id, ''), nullif(s.customer_id, '')) AS customer_id,
        coalesce(nullif(r.product_id, ''), nullif(s.product_id, '')) AS product_id,
        coalesce(nullif(r.seller_id, ''), nullif(s.seller_id, '')) AS seller_id,
        s AS seen
    FROM score_requests r
    ASOF LEFT JOIN session_rows s ON s.session_id = r.session_id AND r.requested_at AT TIME ZONE 'UTC' >= s.pushed_at
    WHERE coalesce(cardinality(features), 0) = 0
), looked_up AS (
    SELECT request_id, u.user_total_orders::DOUBLE AS user_total_orders, u.user_avg_order_value,
        p.product_conversion_rate_7d, p.product_view_count_7d::DOUBLE AS product_view_count_7d,
        v.seller_avg_review_score, seen.session_page_views::DOUBLE AS session_page_views, seen.session_cart_value,
        seen.minutes_since_last_event, seen.checkout_started::DOUBLE AS checkout_started
    FROM completed r
    LEFT JOIN stored u ON u.feature_view = 'user_features' AND u.entity_key = r.customer_id
    LEFT JOIN stored p ON p.feature_view = 'product_features' AND p.entity_key = r.product_id
    LEFT JOIN stored v ON v.feature_view = 'seller_features' AND v.entity_key = r.seller_id
    WHERE r.customer_id || r.product_id || r.seller_id IS NOT NULL
)
SELECT r.* EXCLUDE (seen), 'online' AS source, if(l.request_id IS NULL, 'error', 'ok') AS status,
    if(l.request_id IS NULL, 'invalid', 'none') AS error, seen.log_offset AS state_offset, l.* EXCLUDE (request_id)
FROM completed r LEFT JOIN looked_up l ON l.request_id = r.request_id
UNION ALL BY NAME
FROM score_inputs WHERE source = 'override'
