-- uses: newest_runs, replayed_swaps as pair_swaps, replayed_ticks as pair_ticks, classic_matches
SELECT day, run_id,
       (SELECT count(*) FROM pair_swaps s WHERE s.day = r.day) AS swap_rows,
       (SELECT count(*) FROM pair_ticks t WHERE t.day = r.day) AS tick_rows,
       count(trade_ts) AS staging_rows,
       sum(price_improvement * units_bought::DOUBLE) / nullif(sum(units_bought), 0)::DOUBLE
           AS weighted_price_improvement
FROM newest_runs r LEFT JOIN classic_matches USING (day)
GROUP BY day, run_id
