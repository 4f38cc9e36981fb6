-- uses: last_snapshots, session_state_history
SELECT session_id, session_ts,
    b.session_page_views::BIGINT AS batch_page_views, l.session_page_views AS live_page_views,
    coalesce(b.session_cart_value, 0) AS batch_cart_value, l.session_cart_value AS live_cart_value,
    b.checkout_started::BIGINT AS batch_checkout, l.checkout_started AS live_checkout,
    batch_page_views <> live_page_views OR batch_checkout <> live_checkout
        OR abs(batch_cart_value - live_cart_value) > 0.005 AS differs
FROM last_snapshots b JOIN session_state_history l USING (session_id)
WHERE event_timestamp <= session_ts
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp DESC, log_offset DESC) = 1
