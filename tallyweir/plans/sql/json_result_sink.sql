-- uses: windowed_totals
SELECT json_line FROM windowed_totals
