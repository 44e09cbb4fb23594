-- uses: scored_swaps
SELECT symbol, day, count(*) AS swap_count, sum(s.base_units) AS base_units, count(baseline_ts) AS matched,
       avg(improvement_bps) AS mean_bps, weighted_avg(improvement_bps, s.base_units::DOUBLE) AS weighted_bps,
       avg((improvement_bps > 0)::INTEGER) AS better_share,
       (SELECT weighted_avg(o.improvement_bps, o.base_units::DOUBLE)
        FROM scored_swaps o WHERE o.symbol = s.symbol AND o.day BETWEEN s.day - 6 AND s.day) AS trailing_bps,
       (SELECT weighted_avg(o.improvement_bps, o.base_units::DOUBLE)
        FROM scored_swaps o WHERE o.symbol = s.symbol AND o.day <= s.day) AS to_date_bps
FROM scored_swaps s
GROUP BY symbol, day
