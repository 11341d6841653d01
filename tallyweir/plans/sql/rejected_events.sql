-- uses: decoded_messages
SELECT partition_no, offset_no, arrived_ts, msg_key, reason, text AS raw_text,
    octet_length(payload) AS payload_bytes
FROM decoded_messages
WHERE reason <> 'ok'
