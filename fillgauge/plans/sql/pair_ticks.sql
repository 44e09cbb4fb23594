-- uses: distinct_ticks
SELECT * FROM distinct_ticks WHERE symbol = 'ETHUSDC' AND time_ms IS NOT NULL
