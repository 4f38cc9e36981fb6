-- uses: psi_reports
SELECT * EXCLUDE (comparison) FROM psi_reports WHERE comparison = 'replies'
