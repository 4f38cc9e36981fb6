-- uses: windowed_calls
SELECT window_end, label_name, label_value, count(*) AS n_calls, count(*) / 300 AS request_rate
FROM (
    SELECT window_end, unnest(['status', 'source', 'error', 'will_purchase']) AS label_name,
        unnest([status, source, if(status = 'error', error, NULL), will_purchase::TEXT]) AS label_value
    FROM windowed_calls
)
WHERE label_value IS NOT NULL
GROUP BY ALL
