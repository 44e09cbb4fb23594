-- uses: distinct_swaps
SELECT date_trunc('month', day)::DATE AS true_month, block_month, count(*) AS swap_count FROM distinct_swaps GROUP BY ALL
