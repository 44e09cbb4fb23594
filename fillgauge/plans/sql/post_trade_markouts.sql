-- uses: market_swaps, sound_points
WITH marks AS (
    SELECT s.symbol, side, horizon_ms, base_units::DOUBLE AS weight,
           if(p.ts > trade_ts, direction * 10000 * (p.price / trade_price - 1), NULL) AS markout
    FROM (SELECT *, unnest([10000, 60000, 300000, 3600000])::BIGINT AS horizon_ms FROM market_swaps) s
    ASOF LEFT JOIN sound_points p ON s.symbol = p.symbol AND trade_ts + horizon_ms >= p.ts
)
SELECT symbol, side, horizon_ms, count(*) AS swap_count, count(markout) AS marked, avg(markout) AS mean_bps,
       weighted_avg(markout, weight) AS weighted_bps
FROM marks
GROUP BY symbol, side, horizon_ms
