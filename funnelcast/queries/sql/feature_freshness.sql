-- uses: request_matches
SELECT requested_at::DATE AS request_day, feature_view,
    count(*) FILTER (entity_key IS NULL) AS n_no_key,
    count(entity_key) FILTER (fresh IS NULL) AS n_absent,
    count(*) FILTER (NOT fresh) AS n_expired,
    count(*) FILTER (fresh) AS n_fresh,
    avg((epoch_us(requested_at) - epoch_us(event_timestamp)) / 1e6) FILTER (fresh) AS mean_age_seconds
FROM request_matches
GROUP BY ALL
