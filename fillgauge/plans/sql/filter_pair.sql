SELECT * FROM swaps WHERE token_pair IN ('WETH-USDC', 'USDC-WETH')
