-- uses: bucket_quantiles
SELECT window_end, n_calls, n_calls / 300 AS request_rate, n_errors / n_calls AS error_ratio,
    error_ratio >= 0.05 AS error_alarm, quantile AS latency_p95, in_flight
FROM (FROM bucket_quantiles WHERE measure = 'latency' AND q = 0.95)
JOIN (SELECT window_end, count(*) FILTER (status = 'error') AS n_errors FROM refresh_windows GROUP BY 1)
    USING (window_end)
JOIN (
    SELECT window_end, count(call_id) AS in_flight
    FROM (SELECT DISTINCT window_end FROM refresh_windows)
    LEFT JOIN calls ON started_at <= window_end AND ts > window_end
    GROUP BY 1
) USING (window_end)
