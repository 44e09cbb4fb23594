-- uses: market_swaps, distinct_ticks
WITH trades AS (
    SELECT symbol, trade_ts AS ms, base_units FROM market_swaps
    UNION ALL BY NAME
    SELECT symbol, time_ms AS ms, qty
    FROM distinct_ticks SEMI JOIN markets USING (symbol)
    WHERE time_ms IS NOT NULL AND qty > 0
)
SELECT symbol, ms // 3600000 * 3600000 AS hour_ms, count(base_units) AS swap_count, count(qty) AS tick_count,
       coalesce(sum(base_units), 0) AS swap_units, coalesce(sum(qty), 0) AS exchange_units,
       swap_units::DOUBLE / (swap_units + exchange_units)::DOUBLE AS swap_share
FROM trades
GROUP BY symbol, hour_ms
