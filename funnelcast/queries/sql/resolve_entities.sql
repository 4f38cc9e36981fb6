-- uses: online_session_merge
SELECT *,
    concat_ws(
        ', ',
        if(customer_id IS NULL, 'customer_id', NULL),
        if(product_id IS NULL, 'product_id', NULL),
        if(seller_id IS NULL, 'seller_id', NULL)
    ) AS missing,
    missing = '' AS resolved
FROM (
    SELECT request_id, session_id,
        coalesce(nullif(r.customer_id, ''), nullif(s.customer_id, '')) AS customer_id,
        coalesce(nullif(r.product_id, ''), nullif(s.product_id, '')) AS product_id,
        coalesce(nullif(r.seller_id, ''), nullif(s.seller_id, '')) AS seller_id
    FROM score_requests r LEFT JOIN online_session_merge s USING (session_id)
)
