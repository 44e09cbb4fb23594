-- uses: distinct_ticks
SELECT symbol, time_ms AS ts, count(*) AS tick_count, sum(t.qty) AS qty, sum(t.quote_qty) AS quote_qty,
       sum(t.quote_qty)::DOUBLE / nullif(sum(t.qty), 0)::DOUBLE AS vwap,
       lead(time_ms) OVER (PARTITION BY symbol, day ORDER BY time_ms) AS next_ts
FROM distinct_ticks t
WHERE time_ms IS NOT NULL
GROUP BY symbol, day, time_ms
