-- uses: entity_spine
SELECT *, (row_number() OVER (ORDER BY event_timestamp, session_id))::INT AS row_no
FROM (FROM entity_spine ORDER BY event_timestamp DESC, session_id DESC LIMIT 4000)
