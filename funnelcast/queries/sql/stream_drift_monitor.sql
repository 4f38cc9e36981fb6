-- uses: baseline_values, reply_feature_frame
WITH ranges AS (
    SELECT feature, min(value) AS lo, max(value) AS hi,
        if(count(DISTINCT value) <= 20, list(DISTINCT value), NULL) AS known,
        coalesce(len(known) + 1, ceil(log2(count(*)) + 1))::INT AS k
    FROM baseline_values
    GROUP BY feature
), counted AS (
    -- The baseline's own counts have no hour.
    SELECT hour_start, feature, k, count(*) AS n,
        if(
            known IS NULL,
            least(greatest(floor(k * (value - lo) / (hi - lo)), 0), k - 1),
            coalesce(list_position(known, value), 0)
        )::INT AS bin
    FROM (
        SELECT date_trunc('hour', replied_at) AS hour_start, feature, value
        FROM (UNPIVOT reply_feature_frame ON COLUMNS(* EXCLUDE (reply_id, replied_at)) INTO NAME feature VALUE value)
        UNION ALL BY NAME FROM baseline_values
    ) JOIN ranges USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT b.hour_start, b.feature, c.n, r.n / sum(r.n) OVER w AS r, c.n / sum(c.n) OVER w AS c
    FROM (SELECT DISTINCT hour_start, feature, unnest(range(k)) AS bin FROM counted WHERE hour_start IS NOT NULL) b
    LEFT JOIN counted c USING (hour_start, feature, bin)
    LEFT JOIN (FROM counted WHERE hour_start IS NULL) r USING (feature, bin)
    WINDOW w AS (PARTITION BY b.hour_start, b.feature)
), filled AS (
    SELECT hour_start, feature, n,
        coalesce(r, if(min(r) OVER w <= 1e-4, min(r) OVER w / 1e6, 1e-4)) AS reference_share,
        coalesce(c, if(min(c) OVER w <= 1e-4, min(c) OVER w / 1e6, 1e-4)) AS current_share
    FROM shares
    WINDOW w AS (PARTITION BY hour_start, feature)
)
SELECT hour_start, feature, sum(n)::BIGINT AS n_values,
    sum((reference_share - current_share) * ln(reference_share / current_share)) AS psi, psi >= 0.1 AS drifted
FROM filled
GROUP BY hour_start, feature
