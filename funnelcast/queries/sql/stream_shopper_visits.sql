-- uses: decode_events
WITH gaps AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER w + INTERVAL 30 MINUTES AS opens
    FROM decode_events
    WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, log_offset)
)
SELECT customer_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end, count(*) AS n_events,
    count(*) FILTER (event_type = 'page_view') AS page_views, bool_or(event_type = 'purchase') AS purchased
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS visit FROM gaps)
GROUP BY customer_id, visit
