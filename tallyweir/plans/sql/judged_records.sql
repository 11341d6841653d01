SELECT *, record_text IS NULL OR record_text = 'INVALID' AS is_bad FROM input_records
