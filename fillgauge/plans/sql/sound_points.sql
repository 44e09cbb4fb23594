-- uses: sound_ticks
SELECT symbol, day, time_ms AS ts,
       sum(quote_qty)::DOUBLE / sum(qty)::DOUBLE AS price,
       lead(time_ms) OVER (PARTITION BY symbol, day ORDER BY time_ms) AS next_ts
FROM sound_ticks
GROUP BY symbol, day, time_ms
