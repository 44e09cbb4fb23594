-- uses: market_swaps, sound_points
SELECT s.*, p.ts AS baseline_ts, p.price AS baseline_price, abs(trade_ts - p.ts) AS diff_ms,
       direction * (baseline_price - trade_price) AS price_improvement,
       10000 * price_improvement / baseline_price AS improvement_bps
FROM market_swaps s
LEFT JOIN sound_points p
  ON p.symbol = s.symbol AND p.day = s.day AND p.ts - 10000 < trade_ts AND trade_ts < coalesce(p.next_ts, p.ts) + 10000
QUALIFY row_number() OVER (PARTITION BY s.symbol, tx_hash, order_uid ORDER BY diff_ms, p.ts) = 1
