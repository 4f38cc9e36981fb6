SELECT unnest(range(1, 13))::INT AS bucket_no,
    unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, NULL]::DOUBLE[]) AS upper_bound
