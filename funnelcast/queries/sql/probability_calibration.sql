-- uses: labelled_calls, probability_buckets
SELECT bucket_no, upper_bound, count(*) AS n_calls, avg(p) AS mean_probability, avg(y) AS conversion_rate
FROM labelled_calls ASOF JOIN probability_buckets ON p <= upper_bound
GROUP BY ALL
