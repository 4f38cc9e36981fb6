-- uses: calls
SELECT *, time_bucket(INTERVAL 5 SECONDS, ts) + to_seconds(5 * unnest(range(1, 61))) AS window_end FROM calls
