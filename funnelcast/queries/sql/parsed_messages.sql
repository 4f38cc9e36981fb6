WITH objects AS (
    -- DuckDB's parser also takes trailing commas, NaN and Infinity, which are not JSON.
    SELECT log_offset, payload FROM event_messages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
        AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
), members AS (
    SELECT log_offset, key, last(value ->> '$' ORDER BY id) AS value
    FROM objects, json_each(payload)
    GROUP BY ALL
), fields AS (
    SELECT m.* REPLACE (received_at AT TIME ZONE 'UTC' AS received_at), o.log_offset IS NOT NULL AS is_object,
        f['session_id'] AS session_id, f['customer_id'] AS customer_id, f['product_id'] AS product_id,
        coalesce(f['seller_id'], '') AS seller_id, f['event_type'] AS event_type, f['event_ts'] AS event_ts,
        coalesce(nullif(f['price'], ''), '0') AS price_text,
        regexp_extract(
            f['event_ts'],
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$',
            ['clock', 'zone']
        ) AS t
    FROM event_messages m
    LEFT JOIN objects o USING (log_offset)
    LEFT JOIN (SELECT log_offset, map(list(key), list(value)) AS f FROM members GROUP BY 1) USING (log_offset)
), typed AS (
    SELECT *,
        if(t.clock LIKE '0000%', NULL, try_cast(t.clock AS TIMESTAMP)) - to_minutes(coalesce(
            try_cast(t.zone[1:3] AS INT) * 60 + try_cast(t.zone[1] || t.zone[5:6] AS INT), 0
        )) AS event_timestamp,
        if(
            regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(price_text AS DOUBLE),
            NULL
        ) AS price
    FROM fields
)
SELECT *,
    CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN session_id || customer_id || product_id || event_type || event_ts IS NULL THEN 'missing_field'
        WHEN event_timestamp IS NULL THEN 'bad_time'
        WHEN t.zone = '' THEN 'naive_time'
        WHEN isfinite(price) IS NOT TRUE THEN 'bad_price'
        WHEN event_type NOT IN ('page_view', 'add_to_cart', 'checkout_start', 'purchase') THEN 'unknown_type'
    END AS reason
FROM typed
