-- uses: scored_swaps
-- Every valued swap counts once on its own day and once, as the past, on the next.
WITH twice AS (
    SELECT symbol, day + age AS day, age, usd_value::DOUBLE AS usd, improvement_bps
    FROM (SELECT *, unnest([0, 1]) AS age FROM scored_swaps WHERE baseline_ts IS NOT NULL AND usd_value > 0)
), sums AS (
    SELECT symbol, day, sum(usd) FILTER (age = 0) AS volume, sum(usd) FILTER (age = 1) AS previous_volume,
           weighted_avg(if(age = 0, improvement_bps, NULL), usd) AS bps,
           weighted_avg(if(age = 1, improvement_bps, NULL), usd) AS previous_bps
    FROM twice
    GROUP BY GROUPING SETS ((symbol, day), (day))
)
SELECT m.symbol, day, coalesce(m.volume / d.volume, 0) AS share, m.bps,
       coalesce(m.previous_volume / d.previous_volume, 0) AS previous_share, m.previous_bps,
       d.bps AS overall_bps, d.previous_bps AS previous_overall_bps,
       coalesce(share * (m.bps - m.previous_bps), 0) AS rate_effect_bps,
       (share - previous_share) * (coalesce(m.previous_bps, m.bps) - d.previous_bps) AS mix_effect_bps
FROM sums m JOIN sums d USING (day)
WHERE m.symbol IS NOT NULL AND d.symbol IS NULL AND d.volume > 0 AND d.previous_volume > 0
