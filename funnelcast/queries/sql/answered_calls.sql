-- uses: calls
SELECT *, least(greatest(probability, 0), 1) AS p FROM calls WHERE status = 'ok' AND probability IS NOT NULL
