-- uses: calls
WITH touched AS (
    SELECT call_id, started_at, ts, unnest(range(date_trunc('minute', started_at), ts, INTERVAL 1 MINUTE))
        AS minute_start
    FROM calls
    WHERE started_at < ts
), at_each_start AS (
    SELECT minute_start, a.call_id, count(*) AS in_flight
    FROM touched a JOIN touched b USING (minute_start)
    WHERE b.started_at <= greatest(a.started_at, minute_start) AND b.ts > greatest(a.started_at, minute_start)
    GROUP BY ALL
)
SELECT minute_start, max(in_flight) AS peak_in_flight, count(*) AS n_calls FROM at_each_start GROUP BY 1
