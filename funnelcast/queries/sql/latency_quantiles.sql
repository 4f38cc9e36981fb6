-- uses: bucket_quantiles
SELECT window_end, n_calls, max(quantile) FILTER (q = 0.5) AS p50, max(quantile) FILTER (q = 0.95) AS p95,
    max(quantile) FILTER (q = 0.99) AS p99
FROM bucket_quantiles
WHERE measure = 'latency' AND second(window_end) = 0
GROUP BY ALL
