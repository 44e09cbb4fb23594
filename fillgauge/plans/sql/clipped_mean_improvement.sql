-- uses: scored_swaps
WITH RECURSIVE passes (symbol, swap_count, rounds, bps) AS (
    SELECT symbol, count(*), 0, list(improvement_bps) FROM scored_swaps WHERE baseline_ts IS NOT NULL GROUP BY symbol
    UNION ALL
    SELECT symbol, swap_count, rounds + 1, [x FOR x IN bps IF abs(x - mean) <= 3 * deviation] AS inside
    FROM (SELECT *, list_avg(bps) AS mean, list_stddev_pop(bps) AS deviation FROM passes)
    WHERE deviation > 0 AND len([x FOR x IN bps IF abs(x - mean) > 3 * deviation]) > 0
)
SELECT symbol, swap_count, len(bps) AS kept, rounds, list_avg(bps) AS mean_bps, list_stddev_pop(bps) AS stddev_bps
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
