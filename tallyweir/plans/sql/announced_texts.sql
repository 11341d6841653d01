-- uses: parsed_log_lines
SELECT pod, line_no, logged_ts, message[length('Sending aggregated Request: ') + 1:] AS text
FROM parsed_log_lines
WHERE logged_ts IS NOT NULL AND starts_with(message, 'Sending aggregated Request: ')
