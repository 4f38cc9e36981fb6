-- uses: labelled_calls
SELECT count(*) AS n_calls,
    sum(y * (negatives_up_to - tied_negatives / 2)) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
    avg(precision_here) FILTER (y = 1) AS pr_auc,
    avg(-ln(least(greatest(if(y = 1, p, 1 - p), 2 ** -52), 1 - 2 ** -52))) AS log_loss,
    avg((p - y) ** 2) AS brier,
    coalesce(avg(y) FILTER (p >= 0.5), 0) AS precision,
    coalesce(avg((p >= 0.5)::INT) FILTER (y = 1), 0) AS recall,
    avg((p >= 0.5)::INT) AS positive_rate,
    avg(y) AS base_rate
FROM (
    SELECT *, sum(1 - y) OVER (ORDER BY p) AS negatives_up_to, sum(1 - y) OVER (PARTITION BY p) AS tied_negatives,
        avg(y) OVER (ORDER BY p DESC) AS precision_here
    FROM labelled_calls
)
