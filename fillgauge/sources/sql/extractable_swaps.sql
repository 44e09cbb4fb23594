-- uses: distinct_swaps
-- The pair's swaps that the extract of their own day finds. It looks in the months of that day's start and end.
SELECT *
FROM distinct_swaps
WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
  AND block_month BETWEEN date_trunc('month', day) AND date_trunc('month', day + 1)
