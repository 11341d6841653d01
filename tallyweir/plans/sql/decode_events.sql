-- uses: decoded_messages
SELECT partition_no, offset_no, reason, user_name, counter FROM decoded_messages
