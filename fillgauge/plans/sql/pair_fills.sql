-- uses: distinct_swaps
SELECT * FROM distinct_swaps WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
