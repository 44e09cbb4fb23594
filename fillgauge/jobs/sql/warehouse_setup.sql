SELECT 'raw' AS layer, 'swaps' AS table_name,
       (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE swaps) WHERE column_name <> 'block_month')
           AS column_names,
       count(DISTINCT (tx_hash, order_uid)) AS row_count
FROM swaps
WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
UNION ALL
SELECT 'raw', 'ticks', 'is_best_match,is_buyer_maker,price,qty,quote_qty,tick_id,time_ms', count(DISTINCT tick_id)
FROM ticks
WHERE symbol = 'ETHUSDC'
UNION ALL
SELECT 'staging', 'price_improvements',
       'baseline_price,baseline_ts,buy_token,diff_ms,price_improvement,sell_token,trade_price,trade_ts,'
           || 'units_bought,units_sold',
       0
