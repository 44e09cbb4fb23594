-- uses: distinct_ticks
SELECT symbol, coalesce(t.day::VARCHAR, 'none') AS day, count(*) AS tick_count,
       min(tick_id) AS min_tick_id, max(tick_id) AS max_tick_id, min(time_ms) AS first_ms, max(time_ms) AS last_ms,
       sum(qty) AS qty, sum(quote_qty) AS quote_qty
FROM distinct_ticks t
GROUP BY symbol, t.day
