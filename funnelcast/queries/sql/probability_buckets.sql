SELECT unnest(range(1, 14))::INT AS bucket_no,
    unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99, 1, NULL]::DOUBLE[]) AS upper_bound
