-- uses: market_swaps, sound_points
WITH steps AS (
    SELECT symbol, ts, price, lead(ts, 1, 9223372036854775807) OVER (PARTITION BY symbol ORDER BY ts) AS until_ts
    FROM sound_points
), held AS (
    SELECT s.symbol, tx_hash, order_uid, trade_ts, trade_price, direction, p.price,
           if(p.ts IS NULL, 0, least(until_ts, trade_ts) - greatest(p.ts, trade_ts - 300000)) AS ms
    FROM market_swaps s LEFT JOIN steps p ON p.symbol = s.symbol AND p.ts < trade_ts AND until_ts > trade_ts - 300000
)
SELECT symbol, tx_hash, order_uid, trade_ts, trade_price, sum(ms)::BIGINT AS covered_ms,
       sum(price * ms) / sum(ms) AS baseline_price,
       direction * 10000 * (1 - trade_price / baseline_price) AS improvement_bps
FROM held
GROUP BY symbol, tx_hash, order_uid, trade_ts, trade_price, direction
