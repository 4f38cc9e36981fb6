-- uses: parsed_messages
SELECT log_offset, received_at, session_key, payload, reason FROM parsed_messages WHERE reason IS NOT NULL
