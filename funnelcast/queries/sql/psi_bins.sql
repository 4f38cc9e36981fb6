-- uses: drift_sides
WITH usable AS (
    FROM (UNPIVOT drift_sides ON COLUMNS(* EXCLUDE (comparison, is_current)) INTO NAME feature VALUE value)
    WHERE isfinite(value)
), ranges AS (
    SELECT comparison, feature, min(value) AS lo, max(value) AS hi, count(DISTINCT value) <= 20 AS by_value,
        if(by_value, count(DISTINCT value), ceil(log2(count(*)) + 1))::INT AS k
    FROM usable
    GROUP BY comparison, feature
    HAVING count(DISTINCT is_current) = 2
), placed AS (
    SELECT comparison, feature, is_current,
        if(
            by_value,
            dense_rank() OVER (PARTITION BY comparison, feature ORDER BY value) - 1,
            least(floor(k * (value - lo) / (hi - lo)), k - 1)
        )::INT AS bin_no
    FROM usable JOIN ranges USING (comparison, feature)
), counted AS (
    SELECT comparison, feature, bin_no, count(*) FILTER (NOT is_current) AS reference_count,
        count(*) FILTER (is_current) AS current_count
    FROM (SELECT comparison, feature, unnest(range(k))::INT AS bin_no FROM ranges)
    LEFT JOIN placed USING (comparison, feature, bin_no)
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(reference_count / sum(reference_count) OVER w, 0) AS r,
        nullif(current_count / sum(current_count) OVER w, 0) AS c
    FROM counted
    WINDOW w AS (PARTITION BY comparison, feature)
)
SELECT * EXCLUDE (r, c),
    coalesce(r, if(min(r) OVER w <= 1e-4, min(r) OVER w / 1e6, 1e-4)) AS reference_share,
    coalesce(c, if(min(c) OVER w <= 1e-4, min(c) OVER w / 1e6, 1e-4)) AS current_share,
    (reference_share - current_share) * ln(reference_share / current_share) AS psi_term
FROM shares
WINDOW w AS (PARTITION BY comparison, feature)
