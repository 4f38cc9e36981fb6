-- uses: last_snapshots
SELECT count(*) AS n_sessions, count(*) FILTER (purchased_within_session = 1) AS n_converters,
    avg(purchased_within_session) AS conversion_rate
FROM last_snapshots
