-- uses: answered_calls, probability_buckets
SELECT bucket_no, upper_bound,
    (SELECT count(*) FROM answered_calls WHERE p <= coalesce(upper_bound, 'Infinity')) AS cumulative_count,
    (SELECT count(*) FROM answered_calls) AS n_calls,
    (SELECT coalesce(sum(p), 0) FROM answered_calls) AS probability_sum
FROM probability_buckets
