-- uses: project_columns
SELECT * FROM project_columns
QUALIFY rank() OVER (PARTITION BY trade_ts ORDER BY order_uid, tx_hash) = 1 AND buy_token = 'WETH'
