SELECT pod, line_no, log_line, header.level AS level, header.logger AS logger,
    header.message AS message,
    try_strptime(header.stamp, '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' AS logged_ts
FROM (
    SELECT DISTINCT *, regexp_extract(
        log_line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) +([A-Z]+) +([^ ]+) +\[\] - (.*)',
        ['stamp', 'level', 'logger', 'message']
    ) AS header
    FROM task_logs
)
