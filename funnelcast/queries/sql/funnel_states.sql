-- uses: decode_events
-- The state after every event, for each of three ways to line a session's events up.
WITH clocked AS (
    SELECT *, max(received_at) OVER (ORDER BY log_offset) AS clock FROM decode_events
), paused AS (
    SELECT *, clock <= lag(clock) OVER arrival + INTERVAL 6 HOURS AS continues
    FROM clocked
    WINDOW arrival AS (PARTITION BY session_id ORDER BY log_offset)
), lined_up AS (
    SELECT *, 'event_time' AS line_up, 0 AS run, epoch_us(event_timestamp) AS place FROM paused
    UNION ALL
    SELECT *, 'arrival', 0, 0 FROM paused
    UNION ALL
    SELECT *, 'runs', max(if(continues, NULL, log_offset)) OVER (PARTITION BY session_id ORDER BY log_offset), 0
    FROM paused
), so_far AS (
    SELECT line_up, run, log_offset, session_id, first(customer_id) OVER w AS customer_id,
        first(product_id) OVER w AS product_id, first(seller_id) OVER w AS seller_id, event_timestamp, event_type,
        count(*) OVER w AS n_events,
        count(*) FILTER (event_type = 'page_view') OVER w AS views,
        first_value(if(event_type IN ('page_view', 'add_to_cart'), event_type, NULL) IGNORE NULLS) OVER w AS opener,
        list([(event_type = 'add_to_cart')::DOUBLE, price]) FILTER (event_type <> 'page_view') OVER w AS cart_steps,
        epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) AS gap,
        bool_or(event_type IN ('checkout_start', 'purchase')) OVER w AS checked_out
    FROM lined_up
    WINDOW w AS (PARTITION BY line_up, session_id, run ORDER BY place, log_offset ROWS UNBOUNDED PRECEDING)
)
SELECT * EXCLUDE (views, opener, cart_steps, gap, checked_out),
    views + if(opener = 'add_to_cart', 1, 0) AS session_page_views,
    list_reduce(
        list_prepend([0.0, 0.0]::DOUBLE[], cart_steps),
        lambda cart, step: [0.0, CASE WHEN step[1] = 1 THEN cart[2] + step[2] WHEN cart[2] <= 0 THEN step[2]
            ELSE cart[2] END]
    )[2] AS session_cart_value,
    greatest(gap / 6e7, 0) AS minutes_since_last_event,
    checked_out::BIGINT AS checkout_started
FROM so_far
