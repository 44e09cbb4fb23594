-- uses: paged_pair_ticks
SELECT * EXCLUDE (symbol, day) FROM paged_pair_ticks WHERE day = DATE '2024-02-29'
