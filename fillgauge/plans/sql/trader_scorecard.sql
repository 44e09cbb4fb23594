-- uses: scored_swaps
SELECT lower(s.trader) AS trader, count(*) AS swap_count, count(DISTINCT order_uid) AS order_count,
       count(DISTINCT symbol) AS market_count, min(trade_ts) AS first_ts, max(trade_ts) AS last_ts,
       coalesce(sum(usd_value) FILTER (usd_value > 0 AND baseline_ts IS NOT NULL), 0) AS usd_volume,
       coalesce(sum(usd_value::DOUBLE * improvement_bps / 10000) FILTER (usd_value > 0), 0) AS gain_usd,
       10000 * gain_usd / nullif(usd_volume, 0)::DOUBLE AS weighted_bps,
       rank() OVER (ORDER BY usd_volume DESC) AS volume_rank
FROM scored_swaps s
WHERE s.trader IS NOT NULL
GROUP BY lower(s.trader)
