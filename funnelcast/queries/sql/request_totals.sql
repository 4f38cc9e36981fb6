-- uses: calls
SELECT *, (row_number() OVER (ORDER BY n_calls DESC, status, source, error))::INT AS row_no
FROM (
    SELECT status, source, error, count(*) AS n_calls, count(*) FILTER (will_purchase) AS n_will_purchase,
        count(*) FILTER (NOT will_purchase) AS n_will_not_purchase
    FROM calls
    GROUP BY ALL
)
