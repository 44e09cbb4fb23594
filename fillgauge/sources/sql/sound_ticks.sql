-- uses: distinct_ticks
SELECT * FROM distinct_ticks WHERE time_ms IS NOT NULL AND qty > 0 AND quote_qty > 0
