-- uses: psi_reports
SELECT try_cast(comparison AS DATE) AS month_start, feature, n_current, psi, drifted, dataset_drift
FROM psi_reports
WHERE month_start IS NOT NULL
