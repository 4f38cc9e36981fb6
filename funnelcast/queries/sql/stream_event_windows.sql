-- uses: decode_events
SELECT date_trunc('hour', event_timestamp) AS hour_start, product_id,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'checkout_start') AS checkouts,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM decode_events
GROUP BY ALL
