-- uses: market_swaps, sound_ticks
WITH walk AS (
    SELECT s.symbol, tx_hash, order_uid, time_ms, qty, quote_qty,
           base_units + qty - sum(qty) OVER (PARTITION BY s.symbol, tx_hash, order_uid ORDER BY time_ms, tick_id)
               AS wanted
    FROM market_swaps s JOIN sound_ticks t ON t.symbol = s.symbol AND t.day = s.day AND time_ms >= trade_ts
), fills AS (
    SELECT symbol, tx_hash, order_uid, count(*) AS ticks_used, max(time_ms) AS last_ms,
           sum(quote_qty::DOUBLE * least(wanted, qty)::DOUBLE / qty::DOUBLE) AS paid
    FROM walk
    WHERE wanted > 0
    GROUP BY symbol, tx_hash, order_uid
    HAVING bool_or(qty >= wanted)
)
SELECT symbol, tx_hash, order_uid, trade_ts, trade_price, paid / base_units::DOUBLE AS baseline_price, ticks_used,
       last_ms - trade_ts AS fill_ms, direction * 10000 * (1 - trade_price / baseline_price) AS improvement_bps
FROM market_swaps LEFT JOIN fills USING (symbol, tx_hash, order_uid)
