-- uses: bucket_quantiles
SELECT window_end, n_calls, max(quantile) FILTER (q = 0.5) AS p50, max(quantile) FILTER (q = 0.9) AS p90
FROM bucket_quantiles
WHERE measure = 'probability'
GROUP BY ALL
