SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts, if(isnan(probability), NULL, probability) AS probability),
    (ts AT TIME ZONE 'UTC') - to_microseconds(round(latency_seconds * 1e6)::BIGINT) AS started_at
FROM request_log
