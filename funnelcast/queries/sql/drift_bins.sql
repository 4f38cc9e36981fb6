-- uses: psi_bins
SELECT * EXCLUDE (comparison) FROM psi_bins WHERE comparison = 'time_split'
