-- uses: scored_swaps
WITH minutes AS (
    SELECT symbol, time_ms // 3600000 * 3600000 AS hour_ms, time_ms // 60000 AS minute,
           last(price ORDER BY time_ms, tick_id)::DOUBLE AS closing,
           ln(closing / lag(closing) OVER (PARTITION BY symbol, hour_ms ORDER BY minute)) AS log_return
    FROM ticks
    WHERE time_ms IS NOT NULL AND price > 0
    GROUP BY symbol, hour_ms, minute
), hours AS (
    SELECT symbol, hour_ms, count(*) AS active_minutes, 10000 * sqrt(sum(log_return * log_return)) AS volatility_bps
    FROM minutes
    GROUP BY symbol, hour_ms
)
SELECT h.*, count(improvement_bps) AS swap_count, avg(improvement_bps) AS mean_bps,
       avg(abs(improvement_bps)) AS mean_abs_bps
FROM hours h LEFT JOIN scored_swaps s ON s.symbol = h.symbol AND trade_ts // 3600000 * 3600000 = hour_ms
GROUP BY ALL
