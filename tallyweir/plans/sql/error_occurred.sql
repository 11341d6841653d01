-- uses: error_summary
SELECT * FROM error_summary WHERE errors > 0
