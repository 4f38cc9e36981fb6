-- uses: last_snapshots
SELECT *, n_sessions / sum(n_sessions) OVER (PARTITION BY month_start) AS stage_share
FROM (
    SELECT date_trunc('month', session_ts)::DATE AS month_start,
        CASE WHEN checkout_started = 1 THEN 'checkout' WHEN session_cart_value > 0 THEN 'cart' ELSE 'browse' END
            AS stage,
        count(*) AS n_sessions, sum(purchased_within_session)::BIGINT AS n_converters,
        avg(purchased_within_session) AS conversion_rate
    FROM last_snapshots
    GROUP BY ALL
)
