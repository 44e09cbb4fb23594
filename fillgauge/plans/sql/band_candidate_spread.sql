-- uses: market_swaps, sound_points
SELECT s.symbol, tx_hash, order_uid, trade_ts, count(p.ts) AS candidates, min(p.ts) AS first_ts, max(p.ts) AS last_ts,
       min(p.price) AS low_price, max(p.price) AS high_price, avg(p.price) AS mean_price
FROM market_swaps s
LEFT JOIN sound_points p
  ON p.symbol = s.symbol AND p.day = s.day AND p.ts - 10000 < trade_ts AND trade_ts < p.next_ts + 10000
GROUP BY ALL
