SELECT * REPLACE (
    session_ts AT TIME ZONE 'UTC' AS session_ts,
    if(isnan(session_cart_value), NULL, session_cart_value) AS session_cart_value,
    if(isnan(minutes_since_last_event), NULL, minutes_since_last_event) AS minutes_since_last_event
)
FROM shop_sessions
