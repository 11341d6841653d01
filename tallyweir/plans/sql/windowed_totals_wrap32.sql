-- uses: windowed_totals
SELECT window_start, user_name,
    (((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INTEGER AS total,
    total AS exact_total,
    total NOT BETWEEN -2147483648 AND 2147483647 AS wrapped
FROM windowed_totals
