-- uses: distinct_swaps
SELECT tx_hash, order_uid, block_time, trade_ts FROM distinct_swaps
