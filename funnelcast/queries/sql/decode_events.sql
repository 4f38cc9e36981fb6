-- uses: parsed_messages
SELECT log_offset, received_at, session_id, customer_id, product_id, seller_id, event_type, event_timestamp, price
FROM parsed_messages
WHERE reason IS NULL
