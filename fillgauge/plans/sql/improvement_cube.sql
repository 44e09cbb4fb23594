-- uses: scored_swaps
WITH facts AS (
    SELECT symbol, side, coalesce(upper(trim(order_type, ' ')), 'UNKNOWN') AS order_type, improvement_bps AS bps,
           CASE WHEN usd_value >= 100000 THEN 'large' WHEN usd_value >= 1000 THEN 'medium'
                WHEN usd_value < 1000 THEN 'small' ELSE 'unknown' END AS size_band
    FROM scored_swaps
    WHERE baseline_ts IS NOT NULL
)
SELECT coalesce(f.symbol, 'all') AS symbol, coalesce(f.side, 'all') AS side,
       coalesce(f.order_type, 'all') AS order_type, coalesce(f.size_band, 'all') AS size_band,
       count(*) AS swap_count, avg(bps) AS mean_bps, median(bps) AS median_bps, avg((bps > 0)::INTEGER) AS better_share
FROM facts f
GROUP BY CUBE (f.symbol, f.side, f.order_type, f.size_band)
HAVING count(*) > 0
