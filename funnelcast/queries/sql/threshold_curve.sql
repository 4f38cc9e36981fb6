-- uses: labelled_calls
SELECT DISTINCT p AS threshold, (sum(y) OVER above)::BIGINT AS true_positives,
    (sum(1 - y) OVER above)::BIGINT AS false_positives, avg(y) OVER above AS precision,
    true_positives / greatest(sum(y) OVER (), 1) AS recall,
    false_positives / greatest(sum(1 - y) OVER (), 1) AS false_positive_rate
FROM labelled_calls
WINDOW above AS (ORDER BY p DESC)
