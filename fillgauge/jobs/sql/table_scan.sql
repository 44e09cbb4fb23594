-- uses: pair_ticks
SELECT * EXCLUDE (symbol, day) FROM pair_ticks WHERE day = DATE '2024-02-29'
