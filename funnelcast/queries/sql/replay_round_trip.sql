-- uses: last_snapshots
WITH expected AS (
    SELECT *, greatest(session_page_views, 1)::BIGINT AS views,
        greatest(checkout_started, purchased_within_session)::BIGINT AS checkout,
        if(checkout = 1, coalesce(session_cart_value, 0), greatest(session_cart_value, 0)) AS cart,
        views + (cart > 0)::INT + checkout_started + purchased_within_session AS n_events,
        views = session_page_views AND cart = coalesce(session_cart_value, 0) AND checkout = checkout_started
            AS matches_snapshot
    FROM last_snapshots
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT session_id, session_ts + to_seconds(n_events - 1) AS event_timestamp, views AS session_page_views,
    cart AS session_cart_value, if(n_events > 1, 1 / 60, 0) AS minutes_since_last_event,
    checkout AS checkout_started, matches_snapshot
FROM expected
