-- uses: scored_swaps, tick_repair_merge
WITH points AS (
    SELECT symbol, make_timestamp(time_ms * 1000)::DATE AS day, time_ms AS ts,
           sum(quote_qty)::DOUBLE / sum(qty)::DOUBLE AS price,
           lead(time_ms, 1, time_ms) OVER (PARTITION BY symbol, day ORDER BY time_ms) AS next_ts
    FROM tick_repair_merge
    WHERE time_ms IS NOT NULL AND qty > 0 AND quote_qty > 0
    GROUP BY symbol, time_ms
)
SELECT s.symbol, tx_hash, order_uid, trade_ts,
       baseline_ts AS old_baseline_ts, baseline_price AS old_baseline_price, improvement_bps AS old_bps,
       p.ts AS new_baseline_ts, p.price AS new_baseline_price, direction * 10000 * (1 - trade_price / p.price) AS new_bps
FROM scored_swaps s
LEFT JOIN points p ON p.symbol = s.symbol AND p.day = s.day AND p.ts - 10000 < trade_ts AND trade_ts < p.next_ts + 10000
QUALIFY row_number() OVER (PARTITION BY s.symbol, tx_hash, order_uid ORDER BY abs(trade_ts - p.ts), p.ts) = 1
    AND (baseline_ts IS DISTINCT FROM p.ts OR abs(p.price - baseline_price) > 1e-9 * baseline_price)
