SELECT *,
    if(
        split = 'train',
        count(*) OVER (PARTITION BY split) / (2 * count(*) OVER (PARTITION BY split, purchased_within_session)),
        NULL
    ) AS class_weight
FROM (
    SELECT session_id, session_ts AT TIME ZONE 'UTC' AS session_ts, purchased_within_session,
        if(row_number() OVER (ORDER BY session_ts, session_id) <= count(*) OVER () * 4 // 5, 'train', 'test')
            AS split
    FROM feature_rows
)
