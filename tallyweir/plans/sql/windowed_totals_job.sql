-- uses: windowed_totals
SELECT window_start, user_name, total, json_line FROM windowed_totals
