-- uses: extractable_swaps
SELECT * EXCLUDE (block_month, trade_ts, day) FROM extractable_swaps WHERE day = DATE '2024-02-29'
