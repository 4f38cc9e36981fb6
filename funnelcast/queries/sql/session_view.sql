-- uses: fct_session_features
SELECT DISTINCT
    * REPLACE (session_page_views::BIGINT AS session_page_views, checkout_started::BIGINT AS checkout_started),
    event_timestamp + INTERVAL 6 HOURS AS fresh_until
FROM fct_session_features
