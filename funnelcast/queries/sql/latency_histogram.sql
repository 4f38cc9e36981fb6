-- uses: calls, latency_buckets
SELECT bucket_no, upper_bound,
    (SELECT count(*) FROM calls WHERE latency_seconds <= coalesce(upper_bound, 'Infinity')) AS cumulative_count,
    (SELECT count(*) FROM calls) AS n_calls,
    (SELECT coalesce(sum(latency_seconds), 0) FROM calls) AS latency_sum
FROM latency_buckets
