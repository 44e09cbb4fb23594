-- uses: run_day_lines, newest_runs
SELECT *, epoch_us(block_time) // 1000 AS trade_ts
FROM run_day_lines SEMI JOIN newest_runs USING (run_id)
WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
QUALIFY line_id = min(line_id) OVER (PARTITION BY run_id, order_uid)
