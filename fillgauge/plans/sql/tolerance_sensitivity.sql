-- uses: market_swaps, sound_points
WITH matches AS (
    SELECT s.symbol, tolerance_ms, base_units::DOUBLE AS weight, abs(trade_ts - p.ts) AS diff_ms,
           direction * 10000 * (1 - trade_price / p.price) AS bps
    FROM (SELECT *, unnest([1000, 5000, 10000, 30000, 60000])::BIGINT AS tolerance_ms FROM market_swaps) s
    LEFT JOIN sound_points p
      ON p.symbol = s.symbol AND p.day = s.day
     AND p.ts - tolerance_ms < trade_ts AND trade_ts < coalesce(p.next_ts, p.ts) + tolerance_ms
    QUALIFY row_number() OVER (PARTITION BY tolerance_ms, s.symbol, tx_hash, order_uid ORDER BY diff_ms, p.ts) = 1
)
SELECT symbol, tolerance_ms, count(*) AS swap_count, count(bps) AS matched,
       count(*) FILTER (diff_ms < tolerance_ms) AS close_count,
       avg(diff_ms) AS mean_diff_ms,
       weighted_avg(bps, weight) AS weighted_bps,
       weighted_avg(if(diff_ms < tolerance_ms, bps, NULL), weight) AS close_bps
FROM matches
GROUP BY symbol, tolerance_ms
