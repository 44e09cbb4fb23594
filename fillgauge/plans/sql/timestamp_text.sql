-- uses: distinct_swaps
SELECT tx_hash, order_uid, block_time, strftime(make_timestamp(epoch_us(block_time)), '%Y-%m-%d %H:%M:%S') AS written,
       to_timestamp(trade_ts // 1000) AS read_back
FROM distinct_swaps
