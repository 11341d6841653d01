-- uses: parsed_log_lines
WITH headers AS (
    SELECT * FROM parsed_log_lines WHERE logged_ts IS NOT NULL
), details AS (
    SELECT h.pod, h.line_no, count(*) AS extra_lines,
        string_agg(x.log_line, chr(10) ORDER BY x.line_no) AS detail
    FROM (SELECT * FROM parsed_log_lines WHERE logged_ts IS NULL) x
    ASOF JOIN headers h ON h.pod = x.pod AND x.line_no > h.line_no
    GROUP BY ALL
)
SELECT pod, line_no, logged_ts, level, logger, message, coalesce(extra_lines, 0) AS extra_lines, detail
FROM headers
LEFT JOIN details USING (pod, line_no)
