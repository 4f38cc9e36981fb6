-- uses: view_rows
SELECT * EXCLUDE (fresh_until),
    CASE
        WHEN event_timestamp <= TIMESTAMP '2024-12-30' THEN TIMESTAMP '2024-12-30'
        WHEN event_timestamp <= TIMESTAMP '2024-12-31' THEN TIMESTAMP '2024-12-31'
        ELSE TIMESTAMP '2025-01-01'
    END AS run_end
FROM view_rows
WHERE fresh_until >= TIMESTAMP '2024-12-30' AND event_timestamp <= TIMESTAMP '2025-01-01'
QUALIFY row_number() OVER (PARTITION BY feature_view, entity_key ORDER BY event_timestamp DESC) = 1
