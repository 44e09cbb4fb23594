-- uses: market_swaps, sound_ticks
SELECT s.symbol, tx_hash, order_uid, trade_ts, trade_price, count(tick_id) AS tick_count, sum(qty) AS window_qty,
       sum(quote_qty)::DOUBLE / sum(qty)::DOUBLE AS baseline_price,
       direction * 10000 * (1 - trade_price / baseline_price) AS improvement_bps
FROM market_swaps s LEFT JOIN sound_ticks t ON t.symbol = s.symbol AND abs(time_ms - trade_ts) < 10000
GROUP BY s.symbol, tx_hash, order_uid, trade_ts, trade_price, direction
