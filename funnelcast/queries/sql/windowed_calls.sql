-- uses: calls
SELECT *, date_trunc('minute', ts) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end FROM calls
