-- uses: refresh_windows, windowed_calls, latency_buckets, probability_buckets
WITH buckets AS (
    SELECT measure, coalesce(upper_bound, 'Infinity') AS upper,
        lag(upper_bound, 1, 0) OVER (PARTITION BY measure ORDER BY bucket_no) AS lower
    FROM (
        SELECT 'latency' AS measure, * FROM latency_buckets
        UNION ALL SELECT 'probability', * FROM probability_buckets
    )
), observed AS (
    SELECT 'latency' AS measure, window_end, latency_seconds AS value FROM refresh_windows
    UNION ALL
    SELECT 'probability', window_end, least(probability, 1) FROM windowed_calls
    WHERE status = 'ok' AND probability IS NOT NULL
), counted AS (
    SELECT o.measure, window_end, lower, upper, count(*) AS n,
        sum(count(*)) OVER (PARTITION BY o.measure, window_end ORDER BY upper) AS reached,
        (sum(count(*)) OVER (PARTITION BY o.measure, window_end))::BIGINT AS n_calls
    FROM observed o ASOF JOIN buckets b ON o.measure = b.measure AND value <= upper
    GROUP BY 1, 2, 3, 4
)
SELECT measure, window_end, n_calls, q,
    arg_min(if(isinf(upper), lower, lower + (upper - lower) * (q * n_calls - (reached - n)) / n), upper) AS quantile
FROM (SELECT *, unnest([0.5, 0.9, 0.95, 0.99]::DOUBLE[]) AS q FROM counted)
WHERE reached >= q * n_calls
GROUP BY ALL
