-- uses: market_swaps, sound_ticks
SELECT s.symbol, tx_hash, order_uid, trade_ts, trade_price, time_ms AS baseline_ts,
       sum(quote_qty)::DOUBLE / sum(qty)::DOUBLE AS baseline_price,
       direction * 10000 * (1 - trade_price / baseline_price) AS improvement_bps
FROM market_swaps s
LEFT JOIN sound_ticks t
  ON t.symbol = s.symbol AND is_buyer_maker = (side = 'sell') AND trade_ts - 10000 < time_ms AND time_ms <= trade_ts
GROUP BY s.symbol, tx_hash, order_uid, trade_ts, trade_price, direction, time_ms
QUALIFY row_number() OVER (PARTITION BY s.symbol, tx_hash, order_uid ORDER BY time_ms DESC) = 1
