-- uses: scored_swaps
WITH charged AS (
    SELECT *, (units_sold + if(fee > 0, fee, 0))::DOUBLE / units_bought::DOUBLE AS paid_per_unit,
           direction * 10000 * (1 - pow(paid_per_unit, direction) / baseline_price) AS net
    FROM scored_swaps
    WHERE baseline_ts IS NOT NULL
)
SELECT symbol, day, count(*) AS swap_count,
       weighted_avg(improvement_bps, base_units::DOUBLE) AS gross_bps,
       weighted_avg(net, base_units::DOUBLE) AS net_bps,
       count(*) FILTER (improvement_bps > 0 AND net <= 0) AS lost_to_fees,
       sum(c.fee_usd) AS fee_usd, sum(c.surplus_usd) AS surplus_usd
FROM charged c
GROUP BY symbol, day
