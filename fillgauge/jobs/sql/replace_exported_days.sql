-- uses: distinct_swaps, run_day_lines, newest_runs
SELECT tx_hash, order_uid, block_time, units_sold, units_bought, usd_value, NULL::BIGINT AS run_id
FROM distinct_swaps ANTI JOIN newest_runs USING (day)
WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
UNION ALL
SELECT tx_hash, order_uid, block_time, units_sold, units_bought, usd_value, run_id
FROM run_day_lines SEMI JOIN newest_runs USING (run_id)
WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
QUALIFY line_id = max(line_id) OVER (PARTITION BY run_id, tx_hash, order_uid)
