-- uses: envelope_records
SELECT *, message AS text FROM envelope_records
