-- uses: distinct_ticks
SELECT symbol, tick_id + 1 AS first_missing, lead(tick_id) OVER ids - 1 AS last_missing,
       last_missing - tick_id AS missing_count, (missing_count + 999) // 1000 AS pages_needed,
       time_ms AS before_ms, lead(time_ms) OVER ids AS after_ms
FROM distinct_ticks
WINDOW ids AS (PARTITION BY symbol ORDER BY tick_id)
QUALIFY missing_count > 0
