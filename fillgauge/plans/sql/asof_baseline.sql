-- uses: market_swaps, sound_points
SELECT s.symbol, tx_hash, order_uid, trade_ts, trade_price, p.ts AS baseline_ts, p.price AS baseline_price,
       trade_ts - p.ts AS age_ms, direction * 10000 * (1 - trade_price / p.price) AS improvement_bps
FROM market_swaps s ASOF LEFT JOIN sound_points p ON s.symbol = p.symbol AND s.trade_ts >= p.ts
