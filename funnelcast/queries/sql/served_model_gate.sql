-- uses: labelled_calls
SELECT *, 0.65::DOUBLE AS min_roc_auc,
    CASE WHEN roc_auc >= 0.65 THEN 'passed' WHEN roc_auc < 0.65 THEN 'below_gate' ELSE 'missing' END AS verdict
FROM (
    SELECT call_day, count(*) AS n_calls, sum(y)::BIGINT AS n_positive,
        (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY call_day ORDER BY p) + (count(*) OVER (PARTITION BY call_day, p) - 1) / 2
            AS mid_rank
        FROM labelled_calls
    )
    GROUP BY call_day
)
