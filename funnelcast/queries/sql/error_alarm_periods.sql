-- uses: windowed_calls
WITH alarms AS (
    SELECT window_end, count(*) FILTER (status = 'error') / count(*) AS ratio
    FROM windowed_calls
    GROUP BY 1
    HAVING 20 * count(*) FILTER (status = 'error') >= count(*)
)
SELECT min(window_end) AS first_minute, max(window_end) AS last_minute, count(*) AS n_minutes,
    max(ratio) AS peak_error_ratio
FROM (SELECT *, window_end - to_minutes(row_number() OVER (ORDER BY window_end)) AS period FROM alarms)
GROUP BY period
