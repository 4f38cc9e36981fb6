-- uses: calls
SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, status, source, error, count(*) AS n_calls,
    count(*) / 300 AS request_rate, sum(latency_seconds) AS latency_sum, max(latency_seconds) AS latency_max
FROM calls
GROUP BY ALL
