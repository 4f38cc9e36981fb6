-- uses: parsed_messages
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_events,
    count(*) FILTER (event_timestamp < before) AS n_out_of_order, count(*) FILTER (copy_no > 1) AS n_resent,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (
    SELECT *, lag(event_timestamp) OVER (PARTITION BY session_id ORDER BY log_offset) AS before,
        row_number() OVER (PARTITION BY payload ORDER BY log_offset) AS copy_no,
        greatest((epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6, 0) AS delay
    FROM parsed_messages
    WHERE reason IS NULL
)
GROUP BY ALL
