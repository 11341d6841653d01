-- uses: log_entries
WITH texts AS (
    SELECT pod, line_no, logged_ts, concat_ws(chr(10), message, detail) || chr(10) AS text,
        unnest(['data', 'errors']) AS route,
        unnest([
            '(?s)^Row ''(.*)'' processed successfully\n',
            '(?s)^Processing Row ''(.*)'' failed\n'
        ]) AS pattern
    FROM log_entries
)
SELECT pod, line_no, logged_ts, route, regexp_extract(text, pattern, 1) AS record_text
FROM texts
WHERE regexp_matches(text, pattern)
