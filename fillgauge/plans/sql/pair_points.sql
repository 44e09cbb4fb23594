-- uses: pair_ticks
SELECT day, time_ms AS ts,
       sum(quote_qty)::DOUBLE / nullif(sum(qty), 0)::DOUBLE AS price,
       lead(time_ms) OVER (PARTITION BY day ORDER BY time_ms) AS next_ts
FROM pair_ticks
GROUP BY day, time_ms
