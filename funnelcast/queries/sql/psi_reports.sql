-- uses: psi_bins, feature_names
SELECT comparison, feature, psi, (psi >= 0.1) IS TRUE AS drifted, n_reference, n_current,
    (count(*) FILTER (psi >= 0.1) OVER (PARTITION BY comparison))::INT AS drifted_columns,
    drifted_columns / 9 AS drifted_share, drifted_share >= 0.5 AS dataset_drift
FROM (
    SELECT comparison, count(*) FILTER (NOT is_current) AS n_reference, count(*) FILTER (is_current) AS n_current,
        unnest((SELECT list(feature) FROM feature_names)) AS feature
    FROM drift_sides
    GROUP BY comparison
)
LEFT JOIN (SELECT comparison, feature, sum(psi_term) AS psi FROM psi_bins GROUP BY ALL) USING (comparison, feature)
