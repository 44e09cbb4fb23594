-- uses: pair_matches
SELECT * EXCLUDE (last_point, pick, leads, tx_hash, order_uid)
FROM pair_matches
WHERE last_point = 'never' AND pick = 'farthest' AND leads AND buy_token = 'WETH'
