-- uses: judged_records
WITH checked AS (
    SELECT *, trim(record_text, ' ' || chr(9) || chr(10) || chr(13)) AS bare, concat_ws(
        ',',
        if(record_text IS NULL, 'missing', NULL),
        if(bare = '', 'blank', NULL),
        if(translate(bare, 'invald', 'INVALD') = 'INVALID', 'marker', NULL),
        if(regexp_matches(record_text, '[\r\n]'), 'line_break', NULL)
    ) AS failed_rules
    FROM judged_records
)
SELECT record_id, if(failed_rules = '', 'data', 'errors') AS route, failed_rules,
    (failed_rules <> '') <> is_bad AS rerouted
FROM checked
