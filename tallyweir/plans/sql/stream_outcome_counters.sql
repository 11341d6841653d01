-- uses: outcome_counters
SELECT * FROM outcome_counters
