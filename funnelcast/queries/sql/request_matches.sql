-- uses: view_rows
SELECT r.*, v.* EXCLUDE (feature_view, entity_key), requested_at <= fresh_until AS fresh
FROM (
    SELECT request_id, requested_at AT TIME ZONE 'UTC' AS requested_at,
        unnest(['user_features', 'product_features', 'seller_features', 'session_features']) AS feature_view,
        nullif(unnest([customer_id, product_id, seller_id, session_id]), '') AS entity_key
    FROM score_requests
) r
ASOF LEFT JOIN view_rows v
    ON r.feature_view = v.feature_view AND r.entity_key = v.entity_key AND requested_at >= event_timestamp
