-- uses: view_rows
SELECT * EXCLUDE (fresh_until)
FROM view_rows
WHERE TIMESTAMP '2025-01-01' BETWEEN event_timestamp AND fresh_until
QUALIFY row_number() OVER (PARTITION BY feature_view, entity_key ORDER BY event_timestamp DESC) = 1
