-- uses: drift_sides, feature_names
WITH counted AS (
    SELECT feature, value, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
    FROM (UNPIVOT drift_sides ON COLUMNS(* EXCLUDE (comparison, is_current)) INTO NAME feature VALUE value)
    WHERE comparison = 'time_split' AND isfinite(value)
    GROUP BY ALL
), steps AS (
    SELECT *, lead(value, 1, value) OVER up_to - value AS width,
        abs(sum(r) OVER up_to / nullif(sum(r) OVER whole, 0) - sum(c) OVER up_to / nullif(sum(c) OVER whole, 0))
            AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, coalesce(sum(r), 0)::BIGINT AS n_reference, coalesce(sum(c), 0)::BIGINT AS n_current,
    max(gap) AS ks_statistic, sum(gap * width) AS wasserstein
FROM feature_names LEFT JOIN steps USING (feature)
GROUP BY feature
